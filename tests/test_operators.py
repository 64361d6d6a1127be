"""Compare the skew-resistant operators with their standard equivalents on data with a hot key."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    first,
    last,
    spark_partition_id,
    zeroifnull,
)

from loadgate.operators import bloom, graph, ordered, ranking
from loadgate.operators.bayes import NaiveBayes
from loadgate.operators.joins import lookup
from loadgate.sources.scratch import measure_size, snapshot
from tests.builders import create_df, collect_sorted_tuples, values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return skewed data: about 1/2 hot key and 1/6 null keys, with long runs of null values."""
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None] * 10 + [f"k{i}" for i in range(20)]
    rows = (
        (rng.choice(keys), step, None if step // 700 == 1 else rng.randint(0, 200))
        for step in range(2_000)
    )
    return create_df(spark, "key string, step int, value int", rows)


def test_window_aggregates_match_native_window_functions(skewed):
    actual_df = ordered.with_window_aggregates(
        skewed,
        ["key"],
        ["step"],
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
        running=ordered.sum_before("value"),
        total=ordered.group_total("value"),
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = key_window.orderBy("step").rowsBetween(
        1, Window.unboundedFollowing
    )
    expected_df = skewed.select(
        "*",
        last("value", ignorenulls=True).over(preceding_window),
        first("value", ignorenulls=True).over(following_window),
        zeroifnull(F.sum("value").over(preceding_window)),
        F.sum("value").over(key_window),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_order_statistics_are_exact(skewed):
    quantiles = {"low": ranking.quantile(1, 100), "high": ranking.quantile(19, 20)}
    rows = collect_sorted_tuples(skewed.dropna(subset="value"), "key", "value")
    actual = collect_sorted_tuples(
        ranking.compute_order_statistics(skewed, ["key"], "value", quantiles)
    )
    assert len(actual) == 22
    for key, count, low, high in actual:
        group_values = [value for row_key, value in rows if row_key == key]
        indices = math.ceil(count / 100) - 1, math.ceil(19 * count / 20) - 1
        assert (count, low, high) == (
            len(group_values),
            *(group_values[i] for i in indices),
        )


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_n_per_group(spark, limit):
    df = spark.range(5_000, numPartitions=2).withColumn("key", col("id") < 2)
    top_rows = collect_sorted_tuples(
        ranking.top_n_per_group(df, ["key"], [desc("id")], limit), "key", "place", "id"
    )
    large_group = [(False, rank, 5_000 - rank) for rank in range(1, limit + 1)]
    assert top_rows == [*large_group, (True, 1, 1), (True, 2, 0)]


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark, "key string, note int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    actual_df = lookup(skewed, measure_size(lookup_df), ["key"], how)
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_table = measure_size(
        create_df(spark, "key string", [("hot",)]).hint("merge")
    )
    joined_df = lookup(skewed, lookup_table, ["key"], "left").withColumn(
        "task", spark_partition_id()
    )
    partitions_per_key = dict(
        collect_sorted_tuples(joined_df.groupBy("key").agg(count_distinct("task")))
    )
    assert partitions_per_key["hot"] > 3 and partitions_per_key[None] > 1


def test_snapshot_reports_size_and_writes_to_checkpoint_dir(spark):
    result = snapshot(create_df(spark, "text string", [("x" * 1_000,), (None,)]))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert result.count == 2 and 1_000 <= result.size < 1_100
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in result.rows.inputFiles()
    )


def test_find_roots_handles_deep_and_wide_trees(spark):
    parents = {0: None, 500: None, 999: None}
    parents |= {node: node - 1 for node in range(1, 70)} | dict.fromkeys(
        range(501, 800), 500
    )
    roots = graph.find_roots(
        create_df(spark, "node bigint, parent bigint", parents.items())
    )
    deep_tree = [(node, 0, node) for node in range(70)]
    wide_tree = [(node, 500, int(node > 500)) for node in range(500, 800)]
    assert collect_sorted_tuples(roots.rows) == [*deep_tree, *wide_tree, (999, 999, 0)]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(10_000), 400)
    groups = [nodes[:150], nodes[150:152], nodes[152:]]
    edges = [edge for group in groups[:2] for edge in zip(group, group[1:])]
    edges += [(max(groups[2]), node) for node in groups[2]]
    components = graph.connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    )
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert collect_sorted_tuples(components.rows) == sorted(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = snapshot(bloom.build_filter(spark.range(20_000), ["id"]))
    probed_df = bloom.probe_filter(
        spark.range(40_000), ["id"], bloom_filter.rows, "maybe"
    )
    hits = dict(
        collect_sorted_tuples(
            probed_df.where("maybe").groupBy(col("id") < 20_000).count()
        )
    )
    assert hits[True] == 20_000 and hits.get(False, 0) < 100
    assert bloom_filter.count < 20_000 / 25


def test_empty_bloom_filter_matches_no_keys(spark):
    filter_df = bloom.build_filter(spark.range(0), ["id"])
    probed_df = bloom.probe_filter(spark.range(2), ["id"], filter_df, "maybe")
    assert values(probed_df, "maybe") == [False, False]


def test_naive_bayes_predicts_from_tokens_and_falls_back_to_majority_class(spark):
    training_rows = [
        ("sea", ["wave", "the"]),
        ("sky", ["star", "the"]),
        ("sky", ["moon"]),
        ("sky", []),
    ]
    training_df = create_df(spark, "label string, tokens array<string>", training_rows)
    test_rows = [(1, ["wave", "wave"]), (2, ["moon", "the"]), (3, ["unheard"]), (4, [])]
    test_df = create_df(spark, "no int, tokens array<string>", test_rows)
    labels = [
        label
        for _, label in collect_sorted_tuples(
            NaiveBayes.fit(training_df).predict(test_df)
        )
    ]
    assert labels == ["sea", "sky", "sky", "sky"]
    assert (
        values(NaiveBayes.fit(training_df.limit(0)).predict(test_df), "label")
        == [None] * 4
    )
