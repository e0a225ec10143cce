"""Small synthetic corpora and naive reference helpers for tests."""

import random
import re
import zlib

import duckdb
from pyspark.sql.functions import lit

from starload.llm.queries import TABLES
from tests.support import make_frame

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "score",
        "size",
        "node",
        "rank",
        "lot",
        "known",
        "toxic",
        "count",
        "offset",
    ),
    *(
        "position",
        "order",
        "digest",
        "host",
        "site",
        "threshold",
        "spans",
        "id",
        "place",
        "nth",
    ),
)


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def ngram_set(words, size):
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def replace_words(text, *indices):
    words = text.split()
    for index in indices:
        words[index] = f"edit{index}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 250_000)
EDGE_CASE_ROWS = [
    (None, generate_text("no id", 60), "xx", "a"),
    (None, None, None, None),
    (-1, None, "xx", "a"),
    (-2, "", "xx", None),
    (-3, " \t\r\n\x0b\x0c", None, ""),
    (-4, "Ünï cödé \x00 😀 \x1c İ ", "xx", "a"),
    *[(-5, generate_text("repeated row", 50), "xx", "b")] * 2,
    (-6, generate_text("same id", 50), "xx", "b"),
    (-6, generate_text("other text", 50), "xx", "b"),
    (2**63 - 1, LONG_TEXT, "xx", "a"),
    (-(2**63), "x" * 300_000, "xx", "a"),
]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        make_frame(spark, DOCUMENTS_DDL, padded_rows).coalesce(partitions)
    )


def open_corpus(data_dir):
    """Open the corpus in DuckDB and add a ``held_out`` table with the IDs of a 10% holdout set."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    doc_ids = [
        doc_id
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    connection.execute(
        "CREATE TABLE held_out AS SELECT unnest(?::BIGINT[])", [held_out_ids]
    )
    return connection
