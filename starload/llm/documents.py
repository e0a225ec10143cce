"""Column expressions and join helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    trim,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: long, digest: long>"

_WORD = r"[^\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_OVERSAMPLING_FACTOR = 1.25


def doc_id() -> Column:
    """Cast ``doc_id`` from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Cast ``text`` to string, which also handles all-null ``NullType`` columns."""
    return col("text").cast("string").alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a ``key`` that only duplicate rows share, even when IDs are null or non-unique."""
    # Match the stored key type exactly so joins don't add a cast that hides its partitioning.
    return struct(doc_id(), xxhash64(text(), *extra_cols)).cast(KEY_TYPE).alias("key")


def to_keyed_rows(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests all columns to avoid name collisions."""
    return documents.select(row_key(*extra_cols), struct("*").alias("row"))


def deduplicate_by_key(keyed_rows: DataFrame) -> DataFrame:
    """Keep one row per ``key``. Needs no extra shuffle when adjacent to a join on ``key``."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed_rows.withColumn("nth", row_number).filter(col("nth") == 1).drop("nth")


def exclude_by_key(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded_keys``, preserving all columns."""
    return (
        to_keyed_rows(documents)
        .join(excluded_keys.select("key"), "key", "left_anti")
        .select("row.*")
    )


def word_count(column: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return coalesce(regexp_count(column, lit(_WORD)), lit(0)).cast("long")


def normalize_whitespace(column: Column) -> Column:
    """Collapse whitespace runs to single spaces and trim. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(column, lit("")), _IRREGULAR_WHITESPACE, " "))


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds``, which models must not train on."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(0).alias("held_out")


def hash_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("draw"), *cols), 11) / float(1 << 53)


def sample_prefilter(sample_key: Column, limit: int, row_count: Column | int) -> Column:
    """Return a predicate that prunes most rows before sorting for the ``limit`` lowest keys."""
    return sample_key * row_count < _OVERSAMPLING_FACTOR * limit
