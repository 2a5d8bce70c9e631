import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, column, make_event, frame, settings
from trailkeeper.layouts import TRAIL
from trailkeeper.operators import joins
from trailkeeper.workspace import join_side, create_small_dataframe

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_key_joins_are_null_safe(spark):
    source_df = create_small_dataframe(
        spark, [(None, 1), (None, 2), (0, 3), (0, 4), (5, 5)], "key int, n int"
    )
    target_df = create_small_dataframe(spark, [(None,), (None,), (5,), (6,)], "key int")
    assert column(joins.semi_join_on_keys(source_df, target_df, ["key"]), "n") == [
        1,
        2,
        5,
    ]
    assert column(joins.anti_join_on_keys(source_df, target_df, ["key"]), "n") == [3, 4]
    assert column(
        joins.first_row_per_missing_key(source_df, target_df, ["key"], [F.desc("n")]),
        "n",
    ) == [4]
    assert set(
        to_multiset(joins.compare_key_counts(source_df, target_df, ["key"]))
    ) == {(None, 2, 2), (0, 2, 0), (5, 1, 1), (6, 0, 1)}


@pytest.mark.parametrize(
    "input_partitions, broadcast_hot_keys", [(24, 100), (1, 100), (1, 0)]
)
def test_skew_join_distributes_right_side_hot_key(
    spark, monkeypatch, input_partitions, broadcast_hot_keys
):
    monkeypatch.setattr(joins, "BROADCAST_HOT_KEYS", broadcast_hot_keys)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    left = create_small_dataframe(
        spark, [(0,), (0,), (10,), (11,), (None,)], "key long"
    )
    right = spark.range(0, 6000, 1, input_partitions).selectExpr(
        "nullif(IF(id % 10 = 0, id, 0), 20) AS key", "id"
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined = (
            joins.left_join_spread(left, right, ["key"])
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    expected = left.join(right, "key", "left").withColumn("_matched", F.isnotnull("id"))
    assert to_multiset(joined, "key", "id", "_matched") == to_multiset(expected)
    assert max(to_multiset(joined, "task").values()) <= 0.5 * joined.num_rows


def test_skew_join_distributes_left_side_duplicate_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    # Key 0 is hot on both sides, 1 has a single match, 2 has none, and null never matches.
    left = spark.range(0, 1200, 1, 12).selectExpr("nullif(id % 4, 3) AS key", "id AS l")
    right = spark.range(0, 90, 1, 6).selectExpr(
        "CASE WHEN id = 0 THEN 1L WHEN id < 50 THEN 0 END AS key", "id AS r"
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined = (
            joins.left_join_spread(left, right, ["key"])
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert to_multiset(joined, "key", "l", "r") == to_multiset(
        left.join(right, "key", "left")
    )
    assert (
        min(Counter(key for key, _ in to_multiset(joined, "key", "task")).values()) >= 4
    )


def test_time_pruning_uses_millisecond_granularity(as_if_large):
    target_df = frame(
        as_if_large,
        TRAIL,
        [make_event(n, at(milliseconds=n / 2)) for n in range(8)]
        + [make_event(9, None)],
    )
    pruner = joins.Reach(
        frame(
            as_if_large,
            TRAIL,
            [
                make_event(1, at(0.0015)),
                make_event(7, at(0.002)),
                make_event(None, None),
            ],
        )
    )
    assert column(pruner.in_time(target_df), "sessionid") == [2, 3, 4, 5]
    assert column(pruner.in_time(target_df, with_null_times=True), "sessionid") == [
        2,
        3,
        4,
        5,
        9,
    ]
    assert column(pruner.by_key(target_df, F.col("sessionid")), "sessionid") == [1, 7]


def test_time_pruning_uses_separate_range_for_late_row(as_if_large):
    target_df = frame(
        as_if_large, TRAIL, [make_event(n, at(hours=n)) for n in range(-120, 3)]
    )
    pruner = joins.Reach(
        frame(as_if_large, TRAIL, [make_event(0, at(hours=n)) for n in (-100, 0, 1)])
    )
    assert column(pruner.in_time(target_df), "sessionid") == [-100, 0, 1]
    sparse_pruner = joins.Reach(target_df.filter("sessionid % 2 = 0"))
    assert (
        set(range(-120, 3, 2))
        < set(column(sparse_pruner.in_time(target_df), "sessionid"))
        < set(range(-120, 3))
    )


def test_derived_pruner_reuses_cached_time_ranges(as_if_large):
    target_df = frame(as_if_large, TRAIL, [make_event(n, at(n)) for n in range(4)])
    batch = target_df.filter("sessionid IN (1, 2)")
    pruner = joins.Reach(batch)
    assert column(pruner.in_time(target_df), "sessionid") == [1, 2]
    derived_pruner = pruner.over(batch.union(batch).drop("event_timestamp"))
    assert column(derived_pruner.in_time(target_df), "sessionid") == [1, 2]
    assert column(
        derived_pruner.by_key(target_df, F.col("sessionid")), "sessionid"
    ) == [1, 2]


def test_key_pruning_filters_rows_above_broadcast_limit(as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 50)
    pruner = joins.Reach(
        frame(as_if_large, TRAIL, [make_event(n, at()) for n in range(300)])
    )
    candidate_ids = column(
        pruner.by_key(as_if_large.range(20_000).toDF("sessionid"), F.col("sessionid")),
        "sessionid",
    )
    assert candidate_ids[:300] == list(range(300)) and len(candidate_ids) < 1500


def test_highly_compressible_long_text_is_not_broadcast(spark):
    texts = join_side(
        spark.range(4000).selectExpr("id", "repeat('x', 4000) AS text"), long_text=True
    )
    joined = spark.range(10).join(texts, "id", "left")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("joined_on", [["a"], ["n"]])
def test_first_row_per_counted_key_handles_null_and_hot_keys(
    as_if_large, monkeypatch, joined_on
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    keys = (
        [(1, 1)] * 4 + [(1, None)] * 2 + [(None, None)] * 3 + [(1, 2), (2, 9), (2, 9)]
    )
    df = as_if_large.createDataFrame(
        [(*key, n) for n, key in enumerate(keys)], "a int, b int, n int"
    )
    key_counts = df.filter("NOT a <=> 2").groupBy("a", "b").count()
    first_rows = joins.first_row_per_counted_key(
        df, key_counts, ["a", "b"], [F.desc("n")], joined_on
    )
    assert first_rows.columns == df.columns and column(first_rows, "n") == [3, 5, 8, 9]


@pytest.mark.parametrize("most_words, most_passed", [(100, 200), (1, 1000)])
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    as_if_large, monkeypatch, most_words, most_passed
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", most_words)
    df = as_if_large.range(1000)
    key_hash = F.xxhash64("id")
    candidate_ids, unmatched_ids = (
        column(part, "id")
        for part in joins.split_by_bloom_filter(
            df, key_hash, df.filter("id < 100").select(key_hash)
        )
    )
    assert candidate_ids[:100] == list(range(100)) and len(candidate_ids) <= most_passed
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
