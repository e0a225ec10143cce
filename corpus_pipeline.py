"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage
and ``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables. Every stage
except the last preserves the ``documents`` columns. See each operator's docstring for edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from starload.llm import queries
from starload.llm.curriculum import build_ordered_mix
from starload.llm.decontamination import drop_contaminated
from starload.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from starload.llm.language_id import drop_unidentified
from starload.llm.tasks import Workspace

OUTPUT_SETTING = "spark.starload.corpus.output"


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return drop_unidentified(docs, queries.training_language())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (word 5-gram Jaccard threshold of 0.8)."""
    return drop_near_duplicates(docs, JaccardJoinConfig(ngram=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training."""
    return build_ordered_mix(docs, queries.source_curriculum())


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's location, length and checksum.

    Documents keep their input file order, which is the curriculum order. Output goes to the new
    directory set by ``spark.starload.corpus.output``, or to scratch space if that is unset.
    """
    file_name = input_file_name()
    # Sort by file name length first, because part numbers can exceed their five-digit padding.
    sort_key = struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    keyed_df = docs.select("doc_id", "text", sort_key.alias("place"))
    return queries.write_and_index_tokens(
        keyed_df, ["place"], spark.conf.get(OUTPUT_SETTING, None)
    )


STAGES = [
    ("language_id", filter_by_language),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    with Workspace(spark) as scratch:
        docs, previous_outputs = queries.read(spark, sf_dir, "documents"), []
        for _, apply_stage in STAGES:
            docs = scratch.stage(apply_stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(docs)
