"""Reports on sessions, transactions and activity volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.times import epoch_micros, event_day, floor_time
from trailkeeper.functions.values import is_failure
from trailkeeper.operators.sequences import (
    time_chunk,
    with_running_aggregates,
    with_lag_columns,
)

WRITE_ACTIONS = ("INSERT", "UPDATE", "DELETE")

_UTC_COLUMN = "event_timestamp_utc"


def session_summary(trail: DataFrame) -> DataFrame:
    """Summarize each session's account, counts, time range, longest idle gap and logoff status, ignoring duplicates."""
    events = trail.filter(F.isnotnull("sessionid"))
    totals = (
        events.distinct()
        .groupBy("sessionid")
        .agg(
            F.min("dbusername").alias("dbusername"),
            F.count("*").alias("event_count"),
            F.count_if(is_failure()).alias("failure_count"),
            F.min(_UTC_COLUMN).alias("started_at"),
            F.max(_UTC_COLUMN).alias("ended_at"),
            F.count_distinct("action_name").alias("action_count"),
            F.bool_or(F.col("action_name").eqNullSafe("LOGOFF")).alias("logged_off"),
        )
    )
    event_times = (
        events.filter(F.isnotnull(_UTC_COLUMN))
        .select("sessionid", _UTC_COLUMN)
        .distinct()
    )
    idle_gaps = (
        with_lag_columns(
            event_times,
            ["sessionid"],
            [_UTC_COLUMN],
            time_chunk(_UTC_COLUMN),
            before=_UTC_COLUMN,
        )
        .groupBy("sessionid")
        .agg(
            F.max(epoch_micros(_UTC_COLUMN) - epoch_micros("before")).alias(
                "longest_idle_micros"
            )
        )
    )
    *leading_columns, action_count, logged_off = totals.columns
    return totals.join(idle_gaps, "sessionid", "left").select(
        *leading_columns, "longest_idle_micros", action_count, logged_off
    )


def transaction_summary(trail: DataFrame) -> DataFrame:
    """Summarize each transaction's writes, schemas, system change number (SCN) range and outcome, ignoring duplicates."""

    def is_successful(*actions: str) -> Column:
        return (F.col("return_code") == 0) & F.col("action_name").isin(*actions)

    outcome = (
        F.when(F.bool_or(is_successful("ROLLBACK")), "ROLLBACK")
        .when(F.bool_or(is_successful("COMMIT")), "COMMIT")
        .otherwise("UNKNOWN")
    )
    return (
        trail.filter(F.isnotnull("sessionid") & F.col("transaction_id").rlike("[^0]"))
        .distinct()
        .groupBy("sessionid", "transaction_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_successful(*WRITE_ACTIONS)).alias("write_count"),
            F.count_distinct("object_schema").alias("schema_count"),
            F.min("scn").alias("first_scn"),
            F.max("scn").alias("last_scn"),
            outcome.alias("outcome"),
        )
    )


def concurrent_sessions(trail: DataFrame) -> DataFrame:
    """Report session starts, and peak concurrency at those starts, per instance and UTC hour.

    Concurrency is a running sum over session starts and ends, which avoids a self-join.
    """
    session_intervals = (
        trail.dropna(subset=["instance_id", "sessionid", _UTC_COLUMN])
        .groupBy("instance_id", "sessionid")
        .agg(
            F.min(_UTC_COLUMN).alias("started_at"), F.max(_UTC_COLUMN).alias("ended_at")
        )
    )
    session_deltas = (
        session_intervals.selectExpr(
            "instance_id", "stack(2, started_at, 1, ended_at, -1) AS (time, change)"
        )
        .groupBy("instance_id", "time")
        .agg(
            F.count_if(F.col("change") > 0).alias("starts"),
            F.sum("change").alias("change"),
        )
    )
    return (
        with_running_aggregates(
            session_deltas,
            ["instance_id"],
            ["time"],
            time_chunk("time"),
            open=(F.sum, F.col("change")),
        )
        .filter("starts > 0")
        .groupBy(
            "instance_id", floor_time("time", timedelta(hours=1)).alias("hour_start")
        )
        .agg(
            F.sum("starts").alias("started"),
            F.max(F.zeroifnull("open") + F.col("starts")).alias("peak_open"),
        )
    )


def activity_rollup(trail: DataFrame) -> DataFrame:
    """Roll up event, failure and session counts by day, user and action. `depth` is the number of grouped dimensions."""
    dimensions = ["event_day", "os_username", "action_name"]
    # Pre-aggregate by session so the rollup does not expand every event into four rows.
    session_counts = (
        trail.withColumn("event_day", event_day())
        .groupBy(*dimensions, "sessionid")
        .agg(F.count("*").alias("events"), F.count_if(is_failure()).alias("failures"))
    )
    # Spark's rollup omits the grand total for empty input; a zero-count row ensures there is one.
    zero_row = trail.sparkSession.range(1).selectExpr("0L AS events", "0L AS failures")
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    return (
        session_counts.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            depth.alias("depth"),
            F.sum("events").alias("event_count"),
            F.sum("failures").alias("failure_count"),
            F.count_distinct("sessionid").alias("session_count"),
        )
        .filter("event_count > 0 OR depth = 0")
        .select("depth", *dimensions, "event_count", "failure_count", "session_count")
    )


def policy_hits(records: DataFrame) -> DataFrame:
    """Count events, failures and distinct accounts per audit policy and action."""
    policy_names = F.regexp_extract_all(
        "unified_audit_policies", F.lit("[^, ](?:[^,]*[^, ])?"), 0
    )
    return (
        records.withColumn("policy_name", F.explode(F.array_distinct(policy_names)))
        .groupBy("policy_name", "action_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_failure()).alias("failure_count"),
            F.count_distinct("dbusername").alias("account_count"),
        )
    )
