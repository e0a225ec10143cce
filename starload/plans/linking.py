"""Entity resolution for duplicate hires and misspelt job titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from starload.functions.text import normalize_text
from starload.functions.times import parse_time
from starload.operators.components import connected_components
from starload.operators.skew import skew_join
from starload.operators.spelling import find_one_edit_edges
from starload.runtime import stage


def duplicate_hire_groups(hires: DataFrame) -> DataFrame:
    """Return every hire id with the minimum id and the size of its duplicate group.

    Ids are linked when their rows share a name, ignoring case and spacing, and a valid timestamp.
    Groups are the connected components. Each id is linked only to the minimum id for a name and
    timestamp, so the edge count is linear rather than quadratic in the number of duplicates.
    """
    hires_with_id = hires.filter(col("id") != "")
    records = hires_with_id.select(
        "id",
        normalize_text(col("name")).alias("person"),
        parse_time(col("datetime")).alias("hired_at"),
    )
    records = stage(records).filter((col("person") != "") & col("hired_at").isNotNull())
    match_keys = ["person", "hired_at"]
    id_bounds = records.groupBy(*match_keys).agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    duplicate_keys = stage(
        id_bounds.filter(col("least") != col("greatest")).drop("greatest")
    )
    edges = skew_join(records, duplicate_keys, match_keys, "inner").select(
        "id", "least"
    )

    members = connected_components(edges).toDF("id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    linked = skew_join(members, group_sizes, ["group_id"], "inner")
    return (
        hires_with_id.select("id")
        .distinct()
        .join(linked, "id", "left")
        .select(
            "id",
            coalesce("group_id", "id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def title_variant_groups(jobs: DataFrame) -> DataFrame:
    """Return every job title with the canonical title and the size of its variant group.

    Titles are linked when their edit distance is at most 1 after normalizing case and spacing.
    Groups are the connected components. The canonical title is the most frequent in the group,
    with ties going to the one that sorts first.
    """
    titles = jobs.groupBy("job").count().withColumn("form", normalize_text(col("job")))
    titles = titles.filter(col("form") != "")
    normalized = titles.select("form").distinct()
    normalized = stage(normalized.withColumn("node", monotonically_increasing_id()))
    components = connected_components(find_one_edit_edges(normalized, "node", "form"))
    groups = normalized.join(components, "node", "left")
    groups = groups.select("form", coalesce("component", "node").alias("group"))

    members = stage(skew_join(titles, groups, ["form"], "inner").drop("form"))
    most_frequent_title = F.min(struct(-col("count"), "job"))["job"]
    canonical_titles = members.groupBy("group").agg(
        most_frequent_title.alias("standard_job"), count("*").alias("group_size")
    )
    joined = skew_join(members, canonical_titles, ["group"], "inner")
    return joined.select("job", "standard_job", "group_size")
