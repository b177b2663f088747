"""Test PageRank, connected components and co-occurrence against brute-force Python references."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from clicktide.operators.co_choice import top_co_occurring_items
from clicktide.operators.graph import connected_components, page_rank
from clicktide.plans.items import item_browse_rank
from tests.comparing import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.made_up import event, create_dataframe


def reference_page_rank(weights, damping=0.85):
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transition_matrix[node_index[target], node_index[source]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_browse_rank(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        views = connection.sql(
            """FROM (SELECT DISTINCT user_id, epoch_us(event_time), item_id FROM interactions
                     WHERE interaction_type = 'view') WHERE COLUMNS(*) IS NOT NULL ORDER BY ALL"""
        ).fetchall()
    transitions = Counter(
        (a[2], b[2])
        for a, b in pairwise(views)
        if a[0] == b[0] and a[2] != b[2] and b[1] - a[1] <= 1800e6
    )
    in_counts, out_counts = (
        Counter(edge[endpoint] for edge in transitions.elements())
        for endpoint in (1, 0)
    )

    ranked = collect_sorted_rows(item_browse_rank(spark, data_dir))
    assert {row[0]: row[3] for row in ranked} == pytest.approx(
        reference_page_rank(transitions), rel=0.001
    )
    assert all(row[1:3] == (in_counts[row[0]], out_counts[row[0]]) for row in ranked)
    assert sum(row[3] for row in ranked) == pytest.approx(1 if transitions else 0)


def test_page_rank_with_rank_sinks_dangling_nodes_and_long_chain(spark, few_partitions):
    weights = {(node, node + 1): 1 for node in range(30)}
    weights |= {(100, 101): 1, (101, 100): 1, (5, 100): 3, (200, 200): 2}
    weights |= {(node, 0): 1 for node in range(300, 360)}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = spark.createDataFrame(rows, "source int, target int, weight int")
    assert dict(collect_sorted_rows(page_rank(edges_df))) == pytest.approx(
        reference_page_rank(weights), rel=0.001
    )


def test_connected_components_of_long_chain_star_and_cycle(spark, as_if_large):
    node_ids = random.Random(4).sample(range(10_000), 700)
    chain = node_ids[:400]
    star = node_ids[400:690]
    cycle = node_ids[690:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle),
    ]
    random.Random(5).shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


@pytest.mark.parametrize("small_basket", [1, 6, 128])
def test_co_occurrence_is_exact_for_any_basket_size_threshold(spark, small_basket):
    rng = random.Random(6)
    items = [f"i{i}" for i in range(300)]
    basket_sizes = [
        300,
        280,
        280,
        150,
        30,
        7,
        7,
        6,
        6,
        1,
        *(rng.randint(2, 5) for _ in range(40)),
    ]
    users_by_item = defaultdict(set)
    for user, size in enumerate(basket_sizes):
        for item in rng.sample(items[: max(2 * size, 20)], size):
            users_by_item[item].add(f"u{user}")

    expected = []
    for item, users in users_by_item.items():
        candidates = [
            (-len(users & users_by_item[other]), other)
            for other in items
            if other != item
        ]
        for rank, (negated_count, other) in enumerate(sorted(candidates)[:5], start=1):
            if -negated_count >= 2:
                lift = (
                    -negated_count
                    * len(basket_sizes)
                    / (len(users) * len(users_by_item[other]))
                )
                expected.append((item, rank, other, -negated_count, lift))

    events = [
        event(0, "purchase", user, item)
        for item in items
        for user in users_by_item[item]
    ]
    assert_rows_equal(
        top_co_occurring_items(
            create_dataframe(spark, events), small_basket=small_basket
        ),
        expected,
    )
