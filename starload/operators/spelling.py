"""Link strings at edit distance 1 without an all-pairs comparison.

Each string is indexed by itself and by every *deletion variant*, formed by deleting one code point.
Strings that produce the same variant at the same position differ by a substitution, and a string
equal to the variant differs from all of them by an insertion.

A variant is identified by a 128-bit hash: the XOR of the hashes of its indexed blocks. Blocks
before the deletion are unchanged and blocks after it are shifted by one, so only one block is
rehashed per position, and long strings do not need to be truncated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    substring,
    when,
    xxhash64,
)

_HALVES = ("high", "low")
_FULL_TEXT_POSITION = 0


def find_one_edit_edges(
    df: DataFrame, node_col: str, text_col: str, block_size: int = 128
) -> DataFrame:
    """Return edges that connect all strings one insertion, deletion or substitution apart.

    Each string gets one edge per group of such neighbors, so the edge count scales with string
    length rather than the number of similar pairs. Input strings must be distinct, which bounds
    the number that share a deletion variant by the alphabet size times the variant's length.
    """
    variants_df = _hash_deletion_variants(
        df.select(node_col, text_col).toDF("node", "text"), block_size
    )
    is_full_text = col("place") == _FULL_TEXT_POSITION
    deletion_match = F.min(when(is_full_text, col("node"))).over(
        Window.partitionBy(*_HALVES)
    )
    substitution_match = F.min("node").over(Window.partitionBy(*_HALVES, "place"))
    matches_df = variants_df.withColumn("shorter", deletion_match).withColumn(
        "sibling", substitution_match
    )
    edges_df = matches_df.select("node", coalesce("shorter", "sibling").alias("other"))
    texts_df = df.select(node_col, text_col)
    edges_df = edges_df.filter(col("node") != col("other")).distinct()
    candidates_df = edges_df.join(texts_df.toDF("node", "one"), "node")
    candidates_df = candidates_df.join(texts_df.toDF("other", "two"), "other")
    # Hashes can collide, so verify each candidate. levenshtein returns -1 above the threshold.
    return candidates_df.filter(levenshtein("one", "two", 1) >= 0).select(
        "node", "other"
    )


def _hash_deletion_variants(df: DataFrame, block_size: int) -> DataFrame:
    """Hash each full string and its deletion variants. ``place`` is the 1-based deleted position."""
    block_index, segment, position = map(col, ("block", "piece", "place"))
    # A segment is a block plus the next code point, which shifts into the block after a deletion.
    pattern = rf"(?s)(?=(.{{0,{block_size + 1}}}))(?:.{{1,{block_size}}}|\A\z)"
    segments = posexplode(regexp_extract_all("text", lit(pattern)))
    blocks_df = df.select("node", segments.alias("block", "piece"))

    node_window = Window.partitionBy("node")
    block_hash_cols, hashes = {}, []
    for half in _HALVES:
        original_hash = _block_hash(half, substring(segment, 1, block_size))
        shifted_hash = _block_hash(half, substring(segment, 2, block_size))
        edited_hash = _block_hash(half, overlay(segment, lit(""), position, 1))
        # XOR all shifted hashes, swap in the originals up to this block, then remove this block.
        prefix_xor = bit_xor(original_hash.bitwiseXOR(shifted_hash)).over(
            node_window.orderBy(block_index)
        )
        other_blocks_hash = (
            bit_xor(shifted_hash)
            .over(node_window)
            .bitwiseXOR(prefix_xor)
            .bitwiseXOR(original_hash)
        )
        block_hash_cols |= {
            f"others_{half}": other_blocks_hash,
            f"whole_{half}": bit_xor(original_hash).over(node_window),
        }
        variant_hash = edited_hash.bitwiseXOR(col(f"others_{half}"))
        hashes.append(
            when(position == _FULL_TEXT_POSITION, col(f"whole_{half}")).otherwise(
                variant_hash
            )
        )

    first_position = when(block_index == 0, _FULL_TEXT_POSITION).otherwise(1)
    positions = sequence(first_position, least(length(segment), lit(block_size)))
    variants_df = blocks_df.withColumns(block_hash_cols).withColumn(
        "place", explode(positions)
    )
    return variants_df.select(
        "node", block_index * block_size + position, *hashes
    ).toDF("node", "place", *_HALVES)


def _block_hash(half: str, content: Column) -> Column:
    """Hash a block with its index. An empty block hashes to 0, so it does not affect the XOR."""
    return when(content != "", xxhash64(lit(half), "block", content)).otherwise(0)
