"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and long chains shrink geometrically instead of one edge per step.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from starload.operators.skew import skew_join
from starload.runtime import Scratch


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``pairs_df`` is an edge list with two columns of the same orderable type. Nodes with no edge
    to another node are omitted. Each step releases the previous step's edges, so only the final
    edges remain in scratch space.
    """
    src, dst = map(col, pairs_df.columns)
    edge_cols = greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    with Scratch(pairs_df.sparkSession) as scratch:
        edges_df = scratch.stage(
            pairs_df.filter(src != dst).select(*edge_cols).distinct()
        )
        while steps := _select_star_steps(edges_df):
            for step in steps:
                previous_df, edges_df = edges_df, scratch.stage(step(edges_df))
                scratch.release(previous_df)
        scratch.keep(edges_df)
    roots_df = edges_df.select(col("parent").alias("child"), "parent").distinct()
    return edges_df.unionByName(roots_df).toDF("node", "component")


def _select_star_steps(edges_df: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Select large-star if any parent has a parent, and small-star if any child has several."""
    roles_df = edges_df.unpivot([], ["child", "parent"], "role", "node")
    degrees_df = roles_df.groupBy("node").agg(
        count_if(col("role") == "child").alias("parents"),
        count_if(col("role") == "parent").alias("children"),
    )
    in_chain = (col("parents") > 0) & (col("children") > 0)
    num_chained, num_multi_parent = degrees_df.agg(
        count_if(in_chain), count_if(col("parents") > 1)
    ).first()
    return [
        step
        for step, count in ((_large_star, num_chained), (_small_star, num_multi_parent))
        if count
    ]


def _find_min_parents(edges_df: DataFrame, key_col: str) -> DataFrame:
    return edges_df.groupBy("child").agg(F.min("parent")).toDF(key_col, "least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    joined_df = skew_join(
        edges_df, _find_min_parents(edges_df, "parent"), ["parent"], "left"
    )
    return joined_df.select(
        "child", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    joined_df = skew_join(
        edges_df, _find_min_parents(edges_df, "child"), ["child"], "inner"
    )
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("child"), col("least").alias("parent")
    ).distinct()
