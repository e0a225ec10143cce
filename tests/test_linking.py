import random
from itertools import combinations
from pathlib import Path

import pytest

from starload.operators.components import connected_components
from starload.operators.spelling import find_one_edit_edges
from starload.plans.linking import duplicate_hire_groups, title_variant_groups
from tests.support import HIRES_DDL, to_multiset, find_connected_components

RNG = random.Random(3)
SHUFFLED_NODES = RNG.sample(range(200), 200)
GRAPHS = {
    "empty": [],
    "rising chain": [(n, n + 1) for n in range(200)],
    "shuffled chain": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "sparse": [(RNG.randrange(300), RNG.randrange(300)) for _ in range(200)]
    + [(999, 999)],
}


def assert_components(frame, edges):
    non_loop_edges = [(src, dst) for src, dst in edges if src != dst]
    nodes = {node for edge in non_loop_edges for node in edge}
    components_df = connected_components(frame("a long, b long", edges))
    assert to_multiset(components_df) == to_multiset(
        find_connected_components(nodes, non_loop_edges).items()
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_flood_fill(frame, graph):
    assert_components(frame, GRAPHS[graph])


def test_connected_components_when_hub_is_not_min_node(frame, as_if_large):
    assert_components(frame, [(n, 250) for n in range(500)])


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


@pytest.mark.parametrize("block_size", [1, 2, 3, 128])
def test_one_edit_edges_match_brute_force_components(frame, block_size):
    rng = random.Random(4)
    alphabet = "ab\né\U0001f600"
    texts = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(250)}
    )
    texts_df = frame("n int, text string", enumerate(texts))
    edges = find_one_edit_edges(texts_df, "n", "text", block_size).collect()
    nodes = range(len(texts))
    all_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if is_one_edit_apart(texts[a], texts[b])
    ]
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in edges)
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, all_edges
    )


def test_connected_components_keeps_only_final_checkpoint(spark, frame):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*/rows"))

    checkpoints_before = list_checkpoints()
    connected_components(frame("a long, b long", [(n, n + 1) for n in range(9)]))
    assert len(list_checkpoints() - checkpoints_before) == 1


def test_long_titles_are_compared_without_truncation(frame):
    prefix = "Keeper of " + "very " * 40_000
    titles = [
        prefix + "old keys",
        prefix + "old keyz",
        prefix + "old keyz",
        prefix + "odl keys",
        " ",
        None,
    ]
    groups_df = title_variant_groups(frame("id long, job string", enumerate(titles)))
    assert to_multiset(groups_df) == to_multiset(
        [
            (titles[0], titles[1], 2),
            (titles[1], titles[1], 2),
            (titles[3], titles[3], 1),
        ]
    )


def test_duplicate_hires_link_transitively_through_corrected_row(frame):
    # All names are synthetic test data.
    hires = [
        ("9", "Ana  Lu", "2021-01-05T00:00:00Z"),
        ("10", " ana lu", "2021-1-5T0:0:0Z"),
        ("10", "Ana Luz", "2021-02-01T00:00:00Z"),
        ("11", "ANA LUZ", "2021-02-01T00:00:00Z"),
        ("12", "Ana Luz", "pending"),
        ("13", "Ana Luz", "pending"),
        ("14", " ", "2021-02-01T00:00:00Z"),
        ("15", "", "2021-02-01T00:00:00Z"),
        ("", "Ana Luz", "2021-02-01T00:00:00Z"),
    ]
    groups_df = duplicate_hire_groups(frame(HIRES_DDL, hires))
    singletons = [(id_, id_, 1) for id_ in ("12", "13", "14", "15")]
    assert to_multiset(groups_df) == to_multiset(
        [("9", "10", 3), ("10", "10", 3), ("11", "10", 3), *singletons]
    )
