"""Queries that run each operator with its production settings on a corpus directory.

The directory contains the Parquet tables listed in ``TABLES``. Jobs that train a model hold out a
fixed fold of the documents and flag it in the output, so the result can also be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, when

from starload.llm.curriculum import Curriculum, trace_mix
from starload.llm.decontamination import flag_contaminated
from starload.llm.documents import held_out, normalize_whitespace
from starload.llm.embedding_dedup import cluster_similar_embeddings
from starload.llm.jaccard_join import JaccardJoinConfig, cluster_similar_documents
from starload.llm.language_id import identify_languages
from starload.llm.lm_scoring import score_texts
from starload.llm.repeated_spans import remove_repeated_spans
from starload.llm.token_files import (
    get_tokenizer_path,
    read_token_files,
    write_token_files,
)
from starload.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from starload.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilterConfig, classify_urls
from starload.runtime import create_scratch_dir

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

URL_RULES = (
    Rule(BLOCK, "net/"),
    Rule(ALLOW, "example.net/en/"),
    Rule(BLOCK, "example.com/de/"),
    Rule(ALLOW, "org/fr/"),
)
TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory, inferring the schema from its files."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def training_language() -> Column:
    """Return the language label for the 80% training split, and null for held-out documents."""
    return when(~held_out(5), col("lang"))


def source_curriculum() -> Curriculum:
    """Build a curriculum that assigns sources mean weights of 5, 2 and 1 in round-robin order.

    Over the run, the highest weight decays and the lowest ramps up.
    """
    schedules = lit([[7.5, 5.0, 2.5], [2.0, 2.0, 2.0], [0.5, 1.0, 1.5]])
    return Curriculum(schedules[col("source_rank") % 3], budget=1.0, max_copies=3)


def score_document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    labels = read(spark, corpus_dir, "labels").filter(~held_out(5))
    scored = score_toxicity(read(spark, corpus_dir, "documents"), labels)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(5), "score", predicted, "threshold", "flagged"
    )


def summarize_span_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated spans of 35+ words and return word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_spans(read(spark, corpus_dir, "documents"))
    digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def classify_page_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page. A page counts as bad if its ID is labelled low-quality or toxic."""
    pages = read(spark, corpus_dir, "pages")
    labels = read(spark, corpus_dir, "labels")
    is_bad = ((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    page_labels = labels.select(col("doc_id").alias("page_id"), is_bad)
    labelled_urls = pages.select("page_id", "url").join(page_labels, "page_id")
    return classify_urls(pages, labelled_urls, UrlFilterConfig(URL_RULES))


def find_embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings linked by cosine similarity >= 0.98."""
    return cluster_similar_embeddings(read(spark, corpus_dir, "embeddings"))


def score_with_language_model(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 90% of the documents."""
    scored = score_texts(read(spark, corpus_dir, "documents"), ~held_out(10))
    return scored.select("doc_id", held_out(10), *scored.columns[1:])


def find_jaccard_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find connected components of documents linked by word 3-gram Jaccard similarity >= 0.9."""
    return cluster_similar_documents(
        read(spark, corpus_dir, "documents"), JaccardJoinConfig(ngram=3, threshold=0.9)
    )


def flag_benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Whether each document holds four fifths of the five-word runs of a benchmark item."""
    return flag_contaminated(
        read(spark, corpus_dir, "documents"), read(spark, corpus_dir, "benchmark")
    )


def build_token_file_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to token files in ID order and return an index of their contents."""
    return write_and_index_tokens(read(spark, corpus_dir, "documents"), ["doc_id"])


def summarize_source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix the documents into training order and return each one's word count and positions."""
    return trace_mix(read(spark, corpus_dir, "documents"), source_curriculum())


def identify_document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    predictions = identify_languages(
        read(spark, corpus_dir, "documents"), training_language()
    )
    return predictions.select("doc_id", held_out(5), *predictions.columns[1:])


def write_and_index_tokens(
    documents: DataFrame, order_by: list[str], output_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to scratch space, and return an index with document checksums."""
    spark = documents.sparkSession
    output_dir = output_dir or create_scratch_dir(spark)
    write_token_files(
        documents, output_dir, get_tokenizer_path(TOKENIZER), END_ID, order_by
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
