"""Tests comparing the generic operators with brute-force reference implementations."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    settings,
)
from tillbook.operators.components import connected_components
from tillbook.operators.conflicts import find_losing_batches
from tillbook.operators.joins import lookup
from tillbook.operators.kmeans import kmeans
from tillbook.operators.numbering import (
    dense_rank_descending,
    with_row_number,
    with_running_sum,
)
from tillbook.operators.skew import find_hot_keys
from tillbook.operators.sorting import sort_listing


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield spark


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_with_hot_keys_matches_plain_join(large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN 7 WHEN 2 THEN id END AS k"
    df = large.range(60_000, numPartitions=8).selectExpr(key_expr)
    lookup_df = large.range(0, 1000, 2).selectExpr("int(id) AS k", "-id AS v")
    assert_same_rows(
        collect_rows(lookup(df, lookup_df, "k", how)),
        collect_rows(df.join(lookup_df, "k", how)),
    )


def test_lookup_matches_hot_struct_key_with_null_field(large):
    key_expr = "struct(if(id % 2 = 0, NULL, id) AS part) AS k"
    assert (
        lookup(
            large.range(40_000).selectExpr(key_expr),
            large.range(2).selectExpr(key_expr),
            "k",
        ).count()
        == 20_001
    )


def test_lookup_distributes_duplicate_rows_across_partitions(large):
    df = large.range(64_000, numPartitions=64).selectExpr("if(id % 10 = 0, id, 7) AS k")
    lookup_df = large.range(64_000).toDF("k")
    assert max_partition_fraction(df.join(lookup_df, "k")) > 0.9
    assert max_partition_fraction(lookup(df, lookup_df, "k")) < 0.3


def test_hot_key_salt_counts_scale_with_frequency_and_shuffle_partitions(spark):
    df = spark.range(1_200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 12 = 1 THEN 1 ELSE id END AS k"
    )
    for num_partitions in (50, 500):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            salt_counts = sorted(n for _, n in collect_rows(find_hot_keys(df, ["k"])))
        assert salt_counts == pytest.approx(
            [8 * num_partitions / 12, 8 * num_partitions / 3], rel=0.15
        )
    assert find_hot_keys(df.where("k > 1"), ["k"]) is None
    assert find_hot_keys(df.where("k < 0"), ["k"]) is None


def test_lookup_broadcasts_only_within_the_threshold(spark):
    df = spark.range(2_000_000)
    assert "BroadcastExchange" in get_physical_plan(lookup(df, spark.range(1000), "id"))
    assert "BroadcastExchange" not in get_physical_plan(
        lookup(df, spark.range(10**9), "id")
    )


def test_sort_listing_splits_ties_across_partitions(large):
    df = large.range(32_000, numPartitions=32).selectExpr(
        "if(id % 10 = 0, id, 500) AS k"
    )
    sorted_df = sort_listing(df, desc("k"))
    assert collect_rows(sorted_df) == sorted(collect_rows(df), reverse=True)
    assert max_partition_fraction(sorted_df) < 0.3


def test_row_number_and_running_sum_continue_across_partitions(large):
    rng = Random(3)
    rows = [
        (rng.choice([0, 0, 0, rng.randint(-9, 9)]), n)
        for n in rng.sample(range(5000), 2000)
    ]
    expected = sorted(rows)
    unsorted_df = create_df(large, "k int, n bigint", rows)
    numbered_df = with_row_number(unsorted_df, ["k", "n"], "key", start=2**40)
    assert sorted(collect_rows(numbered_df)) == [
        (*row, 2**40 + index) for index, row in enumerate(expected)
    ]

    running_sums = list(accumulate(n for _, n in expected))
    running_sum_df = with_running_sum(unsorted_df, ["k", "n"], "n")
    assert sorted(collect_rows(running_sum_df)) == [
        (*row, index + 1, running_sums[index], running_sums[-1])
        for index, row in enumerate(expected)
    ]


def test_dense_rank_handles_ties_and_nulls_across_partitions(large):
    rng = Random(4)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + ["a"]),
            rng.choice([None, 50, rng.randint(0, 99)]),
            n,
        )
        for n in range(3000)
    ]
    values_by_group = {
        group: {v for g, v, _ in rows if g == group and v is not None}
        for group, _, _ in rows
    }
    expected = [
        (g, v, n, 1 + sum(v is None or other > v for other in values_by_group[g]))
        for g, v, n in rows
    ]
    ranked_df = dense_rank_descending(
        create_df(large, "g string, v int, n int", rows), "g", "v", "r"
    )
    assert_same_rows(collect_rows(ranked_df), expected)


def flood_fill_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    ]


def test_connected_components_on_random_graph_with_hub_and_loops(spark):
    rng = Random(5)
    edges = [(rng.randint(-99, 300), rng.randint(-99, 300)) for _ in range(220)]
    edges += [
        (1000, 1000),
        (2000, 2001),
        (2001, 2000),
        *((999, leaf) for leaf in range(400, 600)),
    ]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert_same_rows(collect_rows(components_df), flood_fill_components(edges))


def test_connected_components_on_long_chain(spark):
    components_df = connected_components(
        spark.range(500).selectExpr("id", "id + 1 AS next")
    )
    assert_same_rows(collect_rows(components_df), [(node, 0) for node in range(1, 501)])


def find_rejected_sequentially(claims):
    accepted_keys, rejected_batches = set(), []
    for batch_id in sorted({batch_id for batch_id, _ in claims}):
        batch_keys = {
            key for claim_batch_id, key in claims if claim_batch_id == batch_id
        }
        if batch_keys & accepted_keys:
            rejected_batches.append((batch_id,))
        else:
            accepted_keys |= batch_keys
    return rejected_batches


def random_claims(seed):
    rng = Random(seed)
    return {(rng.randint(1, 150), rng.randint(1, 200)) for _ in range(400)}


@pytest.mark.parametrize(
    "claims, claims_per_task",
    [
        pytest.param(random_claims(6), 10_000, id="one slice"),
        pytest.param(random_claims(7), 50, id="many slices"),
        pytest.param(
            {(n, n + step) for n in range(3001) for step in (0, 1)},
            2001,
            id="long chain",
        ),
        pytest.param(
            {(0, 1), (1, 1), *((n, 0) for n in range(1, 400))}, 100, id="hot key"
        ),
        pytest.param(
            {(0, 0), (1, 0), *((n, key) for n in (1, 2, 3) for key in range(1, 200))},
            100,
            id="huge batches",
        ),
        pytest.param(
            {(n, (n + step) * 100 + n // 5) for n in range(200) for step in (0, 1)},
            30,
            id="many chains",
        ),
        pytest.param({(1, 1), (2, 2)}, 100, id="no contest"),
    ],
)
def test_batch_conflict_resolution_matches_sequential_processing(
    spark, claims, claims_per_task
):
    rejected_df = find_losing_batches(
        create_df(spark, "batch_id bigint, k int", claims), ["k"], claims_per_task
    )
    assert_same_rows(collect_rows(rejected_df), find_rejected_sequentially(claims))


def test_simple_conflicts_are_resolved_using_only_joins(spark, monkeypatch):
    monkeypatch.delattr("tillbook.operators.conflicts._follow_chains")
    claims = [(1, 1), (2, 1), (2, 2), (3, 2), (4, 1), (5, 5)]
    assert sorted(
        collect_rows(
            find_losing_batches(
                create_df(spark, "batch_id bigint, k int", claims), ["k"]
            )
        )
    ) == [(2,), (4,)]


@pytest.mark.parametrize(
    "points, n_clusters",
    [
        pytest.param(
            np.random.default_rng(8).dirichlet([1] * 5, 60).tolist(), 4, id="scattered"
        ),
        pytest.param(
            [[0.1, 0.9]] * 30 + [[0.3, 0.7]] * 3, 2, id="two different points"
        ),
        pytest.param(
            [[0.1, 0.9]] * 30 + [[0.1 + n * 1e-9, 0.9] for n in (1, 2, 3)],
            4,
            id="nearly equal points",
        ),
        pytest.param([[1.0]], 1, id="one point"),
    ],
)
def test_kmeans_converges_without_empty_clusters(spark, points, n_clusters):
    result = collect_rows(
        kmeans(
            create_df(spark, "v array<double>", [(point,) for point in points]), "v", 4
        )
    )
    centroids = {
        cluster: np.mean([v for v, c, _ in result if c == cluster], axis=0)
        for _, cluster, _ in result
    }
    assert (len(result), len(centroids)) == (len(points), n_clusters)
    for vector, cluster, distance in result:
        assert distance == pytest.approx(
            np.linalg.norm(vector - centroids[cluster]), abs=1e-11
        )
        assert (
            distance
            <= min(np.linalg.norm(vector - centroid) for centroid in centroids.values())
            + 1e-11
        )
