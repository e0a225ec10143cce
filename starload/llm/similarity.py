"""Near-duplicate detection helpers: exact deduplication, tiled comparison, connected components.

Pairs are materialized only within a tile, as a matrix of bounded size. Each tile emits its nodes'
degrees and a spanning forest, so its output is no larger than its input.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from starload.llm.tasks import Columns, map_groups
from starload.operators.components import connected_components
from starload.operators.skew import skew_join
from starload.runtime import Scratch

Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def with_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row. The result must be staged before it is used."""
    return df.withColumn("node", monotonically_increasing_id())


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``fingerprint`` with its representative ``node``, row count
    (``copies``) and minimum id (``least_id``)."""
    grouped = df.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    return grouped.agg(
        F.min("node").alias("node"),
        count("*").alias("copies"),
        F.min("id").alias("least_id"),
    )


def compare_in_tiles(
    df: DataFrame,
    group_keys: list[str],
    weight: Column,
    compare: Comparison,
    scratch: Scratch,
) -> DataFrame:
    """Compare all pairs of rows within each group, regardless of group size.

    ``df`` must have ``node``, ``copies`` and any columns ``compare`` needs to return a boolean
    adjacency matrix between two blocks. ``weight`` is the fraction of a block that a row occupies.
    Each group is split into blocks by total weight, and each pair of blocks forms one tile.

    Returns one row per matched node per tile: ``node``, its ``root`` in the tile's spanning forest,
    and ``links``, its degree counting every exact duplicate of its neighbours.
    """
    sizes = df.groupBy(*group_keys).agg(
        ceil(F.sum(least(weight, lit(1.0)))).alias("blocks")
    )
    # Large groups are usually rare. Staging exposes that to the planner, avoiding a second shuffle.
    large_groups = scratch.stage(sizes.filter("blocks > 1"))
    with_sizes = skew_join(df, large_groups, group_keys, "left").fillna(1, "blocks")
    blocked = with_sizes.withColumn("block", pmod(xxhash64("node"), col("blocks")))
    paired = blocked.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    keys = [*group_keys, *tile_cols]
    tiles = paired.withColumns(tile_cols).drop("blocks", "other").repartition(*keys)
    tiles = tiles.withColumn("members", count("*").over(Window.partitionBy(*keys)))
    func = partial(_compare_tile, compare)
    return map_groups(
        tiles.filter("members > 1"), keys, func, "node long, root long, links long"
    )


def with_components(
    df: DataFrame, exact_groups: DataFrame, forests: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the minimum ``id`` in the row's connected component.

    ``forests`` is the staged result of :func:`compare_in_tiles`. Exact duplicates are linked to
    one another, and rows with a null fingerprint have no links.
    """
    degrees = forests.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(forests.select("node", "root"))
    linked = scratch.stage(exact_groups.join(components.join(degrees, "node"), "node"))
    labels = linked.groupBy("component").agg(F.min("least_id").alias("reached"))
    labelled = skew_join(linked, labels, ["component"], "inner").select(
        "node", "links", "reached"
    )
    assignments = exact_groups.join(labelled, "node", "left").select(
        "fingerprint",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("reached", "least_id").alias("component_id"),
    )
    joined = skew_join(df, assignments.filter("n_links > 0"), ["fingerprint"], "left")
    singleton_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
    }
    return joined.withColumns(singleton_defaults)


def _compare_tile(compare: Comparison, tile: pa.RecordBatch) -> Columns:
    nodes, first_idx = np.unique(tile["node"].to_numpy(), return_index=True)
    tile = tile.take(first_idx)
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    if not (len(left) and len(right)):
        return [], [], []
    if low == high:
        src, dst = np.nonzero(np.triu(compare(tile, tile), 1))
    else:
        src, dst = np.nonzero(compare(tile.take(left), tile.take(right)))
    src, dst = left[src], right[dst]
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, src, copies[dst])
    np.add.at(degrees, dst, copies[src])
    roots = _find_component_roots(len(nodes), src, dst)
    is_linked = degrees > 0
    return nodes[is_linked], nodes[roots[is_linked]], degrees[is_linked]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
