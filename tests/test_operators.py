"""Tests for the general-purpose operators, using brute-force comparisons and skewed inputs."""

import statistics
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support.tables import collect_tuples
from tillroll.operators.graphs import connected_components, resolve_roots
from tillroll.operators.itemsets import frequent_pairs, frequent_sets
from tillroll.operators.joins import broadcast_if_small, lookup
from tillroll.operators.quantiles import histogram, median, percentile
from tillroll.operators.rows import cluster_for_write, mode_per_key


@pytest.fixture
def frame(spark):
    return lambda rows, *columns: spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns)
    )


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_lookup_uses_skew_join_even_against_an_aggregate(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS value"
    )
    joined_df = lookup(df, df.groupBy("key").count(), "key")
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.max("value"), F.sum("count")), capsys
    )


def test_broadcast_if_small_respects_size_limit(spark, capsys):
    df = spark.range(1000)
    assert "BroadcastHashJoin" in final_plan(
        df.join(broadcast_if_small(df), "id"), capsys
    )
    assert "Broadcast" not in final_plan(
        df.join(broadcast_if_small(df, max_bytes=100), "id"), capsys
    )


def test_clustering_spreads_identical_rows_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(24_000).selectExpr("if(id % 2 = 0, 12000, id) AS key")
    assignments = collect_tuples(
        cluster_for_write(df, ["key"]).select("key", spark_partition_id())
    )
    assert assignments == sorted(assignments)
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values())
        < len(assignments) / 4
    )


def test_mode_per_key_prefers_non_null_and_breaks_ties_by_smallest_value(frame):
    df = frame([(1, None), (1, None), (1, "b"), (1, "a"), (2, None)], "key", "choice")
    assert sorted(collect_tuples(mode_per_key(df, ["key"], "choice"))) == [
        (1, "a", 1, 4),
        (2, None, 1, 1),
    ]


def test_median_and_percentile_match_brute_force(frame):
    rng = Random(0)
    groups = {
        size: sorted(rng.randrange(12) for _ in range(size)) for size in range(1, 45)
    }
    df = frame(
        [(size, value) for size, values in groups.items() for value in values],
        "key",
        "value",
    )
    quantiles_df = (
        histogram(df, ["key"], "value")
        .groupBy("key")
        .agg(median("value"), percentile("value", 95))
    )
    assert sorted(collect_tuples(quantiles_df)) == [
        (size, statistics.median(values), values[(size * 95 + 99) // 100 - 1])
        for size, values in groups.items()
    ]


def test_resolve_roots_follows_long_chains_and_returns_null_for_cycles(frame):
    chain_edges = [(node, node + 1) for node in range(300)]
    cyclic_edges = [(node, node + 1) for node in range(1000, 1040)] + [
        (1040, 1036),
        (2000, 2000),
    ]
    roots_df = resolve_roots(frame(chain_edges + cyclic_edges, "node", "target"))
    expected = [(node, 300, 300 - node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert sorted(collect_tuples(roots_df)) == expected


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(
        collect_tuples(connected_components(frame(edges, "a", "b")))
    ) == sorted(expected)


@pytest.mark.parametrize("min_count", [1, 3, 30])
def test_frequent_pairs_are_exact_for_tiled_and_oversized_baskets(frame, min_count):
    rng = Random(min_count)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([1, 2, 3, 9, 30]))) for _ in range(150)
    ]
    baskets += [list(range(20, 60))] * 3 + [list(range(100, 400))]
    basket_items_df = frame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_count
    ]
    assert (
        sorted(collect_tuples(frequent_pairs(basket_items_df, min_count, tile_width=4)))
        == sorted(expected)
        != []
    )


def test_frequent_sets_match_brute_force(frame):
    rng = Random(0)
    baskets = [
        sorted(rng.sample("abcdefghij", rng.randrange(1, 8))) for _ in range(120)
    ]
    basket_items_df = frame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(3, 8)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= 4
    ]
    assert sorted(
        collect_tuples(frequent_sets(basket_items_df, 4, tile_width=4))
    ) == sorted(expected)
