"""Reconcile a replica against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.times import epoch_micros, event_day
from trailkeeper.layouts import CORE_COLUMNS, EVENT_KEY
from trailkeeper.operators.columns import unpivot_columns
from trailkeeper.operators.joins import (
    Reach,
    compare_key_counts,
    join_null_safe,
    semi_join_on_keys,
    anti_join_on_keys,
)
from trailkeeper.operators.sequences import with_running_aggregates
from trailkeeper.workspace import join_side, stage

# A session's entry IDs are processed in chunks of 2 ** 13.
_ENTRY_CHUNK_BITS = 13


def reconcile_daily(trail_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return daily counts of distinct events on each side, missing and extra events, and duplicate replica rows."""
    in_source = F.col("left_rows") > 0
    in_replica = F.col("right_rows") > 0
    return (
        compare_key_counts(trail_df, replica_df, EVENT_KEY)
        .groupBy(event_day().alias("event_day"))
        .agg(
            F.count_if(in_source).alias("source_events"),
            F.count_if(in_replica).alias("stored_events"),
            F.count_if(~in_replica).alias("missing_events"),
            F.count_if(~in_source).alias("extra_events"),
            (F.sum("right_rows") - F.count_if(in_replica)).alias("surplus_rows"),
        )
    )


def find_altered_rows(trail_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Count, per event and column, the replica rows whose value matches no source row for that event.

    Whole rows are compared first, so only the few without an exact match are unpivoted.
    """
    value_cols = [name for name in CORE_COLUMNS if name not in EVENT_KEY]
    in_range_df = Reach(replica_df).in_time(trail_df, with_null_times=True)
    unmatched_df = stage(
        compare_key_counts(in_range_df, replica_df, [*EVENT_KEY, *value_cols]).filter(
            "left_rows = 0"
        )
    )
    source_df = stage(semi_join_on_keys(in_range_df, unmatched_df, EVENT_KEY))

    replica_values_df = unpivot_columns(
        semi_join_on_keys(unmatched_df, source_df, EVENT_KEY),
        [*EVENT_KEY, "right_rows"],
        value_cols,
    )
    source_values_df = unpivot_columns(source_df, EVENT_KEY, value_cols)
    altered_df = anti_join_on_keys(
        replica_values_df, source_values_df, source_values_df.columns
    )
    return altered_df.groupBy(*EVENT_KEY, "column_name").agg(
        F.sum("right_rows").alias("altered_rows")
    )


def missing_entry_ranges(trail_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Find gaps in each session's entry IDs and count the IDs in each gap that are recoverable from the replica.

    IDs from both sides are merged into one ordered sequence, which avoids a range join and never explodes a gap.
    """
    key_cols = ["sessionid", "entry_id"]
    entries_df = compare_key_counts(
        trail_df.dropna(subset=key_cols), replica_df.dropna(subset=key_cols), key_cols
    )
    source_entry = F.when(F.col("left_rows") > 0, F.col("entry_id"))
    chunk_id = F.shiftright("entry_id", _ENTRY_CHUNK_BITS)
    return (
        with_running_aggregates(
            entries_df,
            ["sessionid"],
            ["entry_id"],
            chunk_id,
            before=(F.max, source_entry),
        )
        .filter("before IS NOT NULL AND (left_rows = 0 OR entry_id > before + 1)")
        .groupBy("sessionid", (F.col("before") + 1).alias("first_missing"))
        .agg(
            (F.max(source_entry) - 1).alias("last_missing"),
            F.count_if(source_entry.isNull()).alias("recoverable"),
        )
        .filter(F.col("last_missing").isNotNull())
    )


def replication_lag(trail_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Report the source and replica high-water marks, lag and pending row count per database and instance."""
    key_cols = ["dbid", "instance_id"]
    event_time = F.col("event_timestamp")
    watermark = F.col("replica_mark")
    watermarks_df = join_side(
        replica_df.groupBy(key_cols).agg(F.max(event_time).alias("replica_mark"))
    )
    return (
        join_null_safe(
            trail_df.select(*key_cols, event_time), watermarks_df, key_cols, "left"
        )
        .unionByName(watermarks_df, allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(
            F.max(event_time).alias("source_mark"),
            F.max(watermark).alias("replica_mark"),
            (epoch_micros(F.max(event_time)) - epoch_micros(F.max(watermark))).alias(
                "lag_micros"
            ),
            F.count_if(
                F.coalesce(event_time > watermark, event_time.isNotNull())
            ).alias("pending_rows"),
        )
    )
