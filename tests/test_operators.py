"""Tests for the generic operators against Python reference results and under data skew."""

import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxshelf.functions.amounts import rounded_ratio
from rxshelf.operators import ordered
from rxshelf.operators.components import connected_components
from rxshelf.operators.joins import (
    CELL_BYTES,
    MAX_BROADCAST_BYTES_SETTING,
    materialize_and_broadcast_if_small,
    lookup_join,
    measure_bytes,
    filter_new_rows,
)
from rxshelf.operators.neighbours import nearest_neighbours
from rxshelf.operators.parallel import map_concurrently
from rxshelf.operators.typos import TYPO_KEY_COLUMNS, with_typo_keys
from tests.support import physical_plan, settings, values


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, *"abcde"]
    return [(rng.choice(keys), turn, rng.randint(-5, 9)) for turn in range(300)]


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "key string, turn long, amount long")


def test_running_aggregates(skewed, skewed_rows, either_way):
    aggregated = (
        ordered.in_order(skewed, ["key"], ["turn"])
        .before(total=ordered.total("amount"), highest=ordered.running_max("amount"))
        .after(lowest=ordered.running_min("amount"))
    )
    actual = values(aggregated.rows)
    assert len(actual) == len(skewed_rows)
    for key, turn, _, *aggs in actual:
        preceding = [amount for k, t, amount in skewed_rows if k == key and t < turn]
        following = [amount for k, t, amount in skewed_rows if k == key and t > turn]
        assert aggs == [
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        ]


def test_running_aggregate_carries_across_partitions_emptied_by_filter(
    skewed, strained
):
    partitioned = ordered.in_order(skewed, [], ["turn"])
    assert partitioned.rows.select(F.spark_partition_id()).distinct().count() > 2
    filtered = partitioned.where(F.col("turn").isin(1, 299))
    actual = filtered.before(previous=ordered.running_max("turn")).rows
    assert sorted(values(actual, "turn", "previous")) == [(1, None), (299, 1)]


def test_hot_group_is_sorted_across_multiple_tasks(spark):
    df = spark.range(600_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = (
            ordered.in_order(df, ["key"], ["id"]).before(n=ordered.total(F.lit(1))).rows
        )
        hot = numbered.withColumn("task", F.spark_partition_id()).where(F.isnull("key"))
        tasks, errors = hot.agg(
            F.count_distinct("task"), F.count_if(F.expr("n * 3 != id"))
        ).first()
    assert tasks > 1 and errors == 0
    assert not ordered.has_hot_group(df.dropna(), ["key"])


def test_split_isolates_only_hot_groups(spark, skewed, skewed_rows):
    with settings(spark, {ordered.MAX_GROUP_ROWS_SETTING: "100"}):
        regular, hot = ordered.split_hot_groups(skewed, ["key"])
    assert set(values(hot, "key")) == {"hot"} and "hot" not in values(regular, "key")
    assert regular.count() + hot.count() == len(skewed_rows)


def test_ranks(skewed, skewed_rows, either_way):
    actual = values(ordered.with_ranks(skewed, ["key"], rank="amount"))
    assert len(actual) == len(skewed_rows)
    for key, _, amount, rank in actual:
        assert rank == 1 + sum(
            k == key and other < amount for k, _, other in skewed_rows
        )


def test_medians(skewed, skewed_rows, either_way):
    groups = defaultdict(list)
    for key, _, amount in skewed_rows:
        groups[key].append(amount)
    expected = {
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    }
    assert set(values(ordered.compute_medians(skewed, ["key"], "amount"))) == expected


def test_assigned_ids_are_consecutive_in_sort_order(skewed):
    numbered = ordered.assign_ids(
        skewed.repartition(5), "id", [-F.col("turn")], start=2**40
    )
    assert sorted(values(numbered, "id", "turn")) == [
        (2**40 + n, 299 - n) for n in range(300)
    ]


def test_lookup_join_uses_skew_join_between_aggregations(spark, strained):
    df = spark.range(0, 200_000, 1, 8).withColumn("key", F.col("id") % 2 * F.col("id"))
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        joined = lookup_join(df, df.groupBy("key").count(), "key")
        max_total = joined.groupBy("key").agg(F.sum("count").alias("n")).agg(F.max("n"))
        assert max_total.collect()[0][0] == 100_000**2
    assert "skew=true" in physical_plan(max_total)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_lookup_join_uses_skew_join_when_key_has_a_third_of_wide_rows(
    spark, strained, kind
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast(kind)
    df = spark.range(0, 90_000, 1, 8).select(
        key.alias("key"), F.md5(F.hex("id")).alias("text")
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        joined = lookup_join(df, df.groupBy("key").count(), "key")
        totals = joined.groupBy("key").agg(
            F.sum(F.length("text") * F.col("count")).alias("n")
        )
        max_total = totals.agg(F.max("n"))
        assert max_total.collect()[0][0] == 32 * 30_000**2
    assert "skew=true" in physical_plan(max_total)


def test_lookup_join_distinguishes_null_from_numeric_keys(spark, either_way):
    ids = [None, -1, 0, -(2**63), 2**63 - 1]
    df = spark.createDataFrame(zip(ids), "id long")
    lookup = df.withColumn("found", F.col("id"))
    assert sorted(values(lookup_join(df, lookup, "id")), key=str) == sorted(
        zip(ids, ids), key=str
    )
    assert values(lookup_join(df, lookup.dropna(), "id", "left_anti"), "id") == [None]


def test_measure_bytes_counts_nested_strings_and_rejects_arrays(spark):
    nested = spark.range(10).select(
        F.struct("id", F.repeat(F.lit("x"), 500).alias("text"))
    )
    assert measure_bytes(nested.toDF("row")) == 10 * (2 * CELL_BYTES + 500)
    with pytest.raises(TypeError, match="ids cannot be measured"):
        measure_bytes(spark.range(1).select(F.array("id").alias("ids")))


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(1, True), (1000, False)])
def test_broadcast_depends_on_measured_size(spark, strained, text_length, is_broadcast):
    lookup = spark.range(100).withColumn("text", F.repeat(F.lit("x"), text_length))
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: "10000"}):
        joined = lookup_join(
            spark.range(500), materialize_and_broadcast_if_small(lookup), "id"
        )
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
    assert joined.count() == 100


def test_filter_new_rows_pushes_down_id_range(spark, given):
    existing = given(sales_transactions=[{}] * 9).sales
    new_df = filter_new_rows(
        spark.range(8, 12).toDF("transaction_id"), existing, "transaction_id"
    )
    assert "GreaterThanOrEqual(transaction_id,8)" in physical_plan(new_df)
    assert sorted(values(new_df, "transaction_id")) == [10, 11]


def test_single_old_id_does_not_widen_scan_range(spark, given):
    existing = given(sales_transactions=[{}] * 9).sales
    incoming = spark.createDataFrame(
        [(3,), (9_000_000,), (9_000_005,)], "transaction_id long"
    )
    new_df = filter_new_rows(incoming, existing, "transaction_id")
    assert "LessThanOrEqual(transaction_id,3)" in physical_plan(new_df)
    assert sorted(values(new_df, "transaction_id")) == [9_000_000, 9_000_005]


def test_rounded_ratio_rounds_half_up(spark):
    pairs = spark.createDataFrame(
        [(41, 40), (1, 8), (2, 3), (0, 5), (201, 200)], "a long, b long"
    )
    ratios = pairs.select(rounded_ratio("a", "b", places=2).alias("ratio"))
    assert values(ratios, "ratio") == [1.03, 0.13, 0.67, 0, 1.01]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 700)
    path = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [*itertools.pairwise(path), *((node, max(star)) for node in star)]
    edges += [*itertools.pairwise(cycle + cycle)]
    expected = {
        node: min(ids) for ids in (path, star, cycle) for node in ids if node > min(ids)
    }
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(values(actual)) == sorted(expected.items())


def test_strings_share_typo_key_iff_within_edit_distance_one(spark):
    letters = "ab😀"
    words = [
        "".join(word)
        for size in range(5)
        for word in itertools.product(letters, repeat=size)
    ]
    keyed = with_typo_keys(spark.createDataFrame(zip(words), "word string"), "word")
    keys = defaultdict(set)
    for word, *key in values(keyed, "word", *TYPO_KEY_COLUMNS):
        keys[word].add(tuple(key))
    for word in words:
        edits = {
            word[:pos] + inserted + word[pos + n_deleted :]
            for pos in range(len(word) + 1)
            for n_deleted in (0, 1)
            for inserted in ["", *letters]
        }
        assert {other for other in words if keys[word] & keys[other]} == edits & set(
            words
        )


def test_multilevel_neighbour_search_has_high_recall(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    actual = values(nearest_neighbours(points, k=4, cell_size=16, probes=12))
    similarities = vectors @ vectors.T
    kth_score = np.sort(similarities, axis=1)[:, -4]
    assert (
        len({(point, other) for point, _, other in actual})
        == len(actual)
        == 4 * len(vectors)
    )
    assert all(
        abs(score - similarities[point, other]) < 1e-12
        for point, score, other in actual
    )
    assert (
        np.mean([score >= kth_score[point] - 1e-12 for point, score, _ in actual])
        > 0.97
    )


@pytest.mark.parametrize("n_points", [4000, 6000])
def test_default_neighbour_search_probes_cells_regardless_of_input_size(
    spark, n_points
):
    vectors = np.random.default_rng(6).normal(size=(n_points, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    kth_score = np.partition(vectors @ vectors.T, -6, axis=1)[:, -6]

    def recall(**options):
        actual = values(nearest_neighbours(points, k=6, **options))
        return sum(score >= kth_score[point] - 1e-12 for point, score, _ in actual) / (
            6 * n_points
        )

    assert recall(probes=1) < recall() and recall() > 0.98


def test_map_concurrently_raises_after_all_jobs_finish(spark):
    finished = []

    def job(number):
        finished.append(number)
        return 1 / number

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, range(20), job)
    assert sorted(finished) == list(range(20))
