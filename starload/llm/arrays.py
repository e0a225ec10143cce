"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from math import prod

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_CACHE_LINE = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any of the equal-length columns changes."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def aligned_zeros(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate cache-aligned float32 zeros, so that a row of 16 fits in a single cache line."""
    num_bytes = 4 * prod(shape)
    buffer = np.zeros(num_bytes + _CACHE_LINE, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE
    return buffer[start : start + num_bytes].view(np.float32).reshape(shape)


class AlignedTable:
    """Broadcast wrapper that cache-aligns ``cells`` with :func:`aligned_zeros` when unpickled."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    def __setstate__(self, state: dict[str, np.ndarray]) -> None:
        self.cells = aligned_zeros(state["cells"].shape)
        self.cells[:] = state["cells"]


class HashIndex:
    """Index of distinct, uniformly distributed 64-bit hashes, with about one probe per lookup."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        bits = len(hashes).bit_length() + 2
        self.missing = len(hashes)
        self._shift = 64 - bits
        self._sorted = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, self.missing).astype(np.int32)
        lower_bounds = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._sorted, lower_bounds).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's original index, or ``missing`` (the number of entries) if absent."""
        slots = self._directory[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._sorted[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._sorted[slots[pending]] < hashes[pending]]
        return np.where(
            self._sorted[slots] == hashes, self._places[slots], self.missing
        )
