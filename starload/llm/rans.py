"""Compress blocks of token ids with a static range asymmetric numeral system (rANS; Duda, 2013).

Consecutive ids are interleaved across coder states (*lanes*) that share one stream of 32-bit words
(Giesen, "Interleaved entropy coders", 2014), so numpy can vectorize each step over a row of ids.

A block is little-endian and contains a header, one checkpoint per segment of steps, and the word
stream. A checkpoint stores the stream offset, the CRC-32 of the segment's ids and the state of
every lane, so each segment can be decoded and verified independently.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

SCALE_BITS = 20

# Magic bytes, CRC-32 of the frequency table, id count, lane count, steps per segment.
_HEADER_STRUCT = struct.Struct("<4sIQII")
_MAGIC = b"rAN1"
_MIN_STATE = np.uint64(1 << 31)
_MIN_STEPS = 256


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies summing to ``2**SCALE_BITS``; nonzero counts stay nonzero."""
    is_nonzero = counts > 0
    free_slots = (1 << SCALE_BITS) - is_nonzero.sum()
    if free_slots < 0:
        raise ValueError(f"at most {1 << SCALE_BITS} different ids can be coded")
    frequencies = is_nonzero + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a frequency table shared across the corpus."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._checksum = zlib.crc32(frequencies.astype("<u4"))

    def encode(
        self, ids: np.ndarray, lanes: int = 1024, segment_steps: int = 512
    ) -> bytes:
        """Encode one block. Short blocks use fewer lanes, as each costs 8 bytes per checkpoint."""
        if len(ids) and (
            ids.max() >= len(self._starts) or not (self._frequencies > 0)[ids].all()
        ):
            raise ValueError("an id has no frequency in the table")
        lanes = min(lanes, len(ids) // _MIN_STEPS + 1)
        segment_size = lanes * segment_steps
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
        states = np.full(lanes, _MIN_STATE)
        words = []
        n_written = 0
        # rANS is last-in, first-out, so encode the ids in reverse order.
        for index in reversed(range(len(checkpoints))):
            segment = ids[index * segment_size : (index + 1) * segment_size]
            words.append(self._push(states, segment.astype(np.int64)))
            n_written += len(words[-1])
            checkpoints[index] = n_written, zlib.crc32(segment.astype("<u4")), states
        checkpoints["place"] = n_written - checkpoints["place"]
        header = _HEADER_STRUCT.pack(
            _MAGIC, self._checksum, len(ids), lanes, segment_steps
        )
        return b"".join(
            [header, checkpoints.tobytes(), *map(np.ndarray.tobytes, words[::-1])]
        )

    def decode(self, block: bytes, segments: slice = slice(None)) -> np.ndarray:
        """Decode and verify a block, or a slice of its segments, and return the ids as uint32."""
        try:
            magic, table_checksum, n_ids, lanes, segment_steps = (
                _HEADER_STRUCT.unpack_from(block)
            )
            segment_size = lanes * segment_steps
            dtype = _checkpoint_dtype(lanes)
            checkpoints = np.frombuffer(
                block, dtype, -(-n_ids // segment_size), _HEADER_STRUCT.size
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER_STRUCT.size + checkpoints.nbytes
            )
        except (struct.error, ValueError, ArithmeticError) as error:
            raise CorruptBlockError(
                "the header or the length of the block is wrong"
            ) from error
        if (magic, table_checksum) != (_MAGIC, self._checksum):
            raise CorruptBlockError("the block was not coded with this frequency table")

        decoded = [np.empty(0, "<u4")]
        for index in range(len(checkpoints))[segments]:
            offset, checksum, states = checkpoints[index]
            size = min(segment_size, n_ids - index * segment_size)
            decoded.append(self._pop(states.astype(np.uint64), words[offset:], size))
            if zlib.crc32(decoded[-1]) != checksum:
                raise CorruptBlockError(f"the checksum of segment {index} is wrong")
        return np.concatenate(decoded)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self._starts), dtype=np.min_scalar_type(len(self._starts)))
        return np.repeat(ids, self._frequencies.view(np.int64))

    def _push(self, lanes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode ids into the lane states in place and return the emitted words in decode order."""
        words = []
        for start in reversed(range(0, len(ids), len(lanes))):
            row = ids[start : start + len(lanes)]
            states = lanes[: len(row)]
            frequencies = self._frequencies[row]
            overflow = (states >= frequencies << (63 - SCALE_BITS)).nonzero()[0]
            overflow_states = states[overflow]
            words.append(overflow_states)
            states[overflow] = overflow_states >> 32
            quotients = states // frequencies
            states += quotients * ((1 << SCALE_BITS) - frequencies) + self._starts[row]
        return np.concatenate(words[::-1]).astype("<u4")

    def _pop(self, lanes: np.ndarray, words: np.ndarray, n_ids: int) -> np.ndarray:
        ids, offset = np.empty(n_ids, "<u4"), 0
        for start in range(0, n_ids, len(lanes)):
            states = lanes[: n_ids - start]
            slots = states & ((1 << SCALE_BITS) - 1)
            row = self._id_of_slot[slots.view(np.int64)].astype(np.int64)
            ids[start : start + len(row)] = row
            states >>= SCALE_BITS
            states *= self._frequencies[row]
            states += slots - self._starts[row]
            underflow = (states < _MIN_STATE).nonzero()[0]
            if offset + len(underflow) > len(words):
                raise CorruptBlockError("the block ends too early")
            states[underflow] = (states[underflow] << 32) | words[
                offset : offset + len(underflow)
            ]
            offset += len(underflow)
        return ids


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )
