"""Incremental streaming aggregations. Final results do not depend on arrival order.

Each incoming row is first converted to a single-row partial aggregate. One query then merges any number of
partial aggregates: those in a micro-batch on write, and the stored ones on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailkeeper.functions.text import ascii_lower
from trailkeeper.functions.times import (
    to_micros,
    parse_timestamp_24h,
    time_bucket_start,
)
from trailkeeper.functions.values import is_failure
from trailkeeper.layouts import EVENT_KEY
from trailkeeper.operators.columns import unpivot_columns
from trailkeeper.operators.lookups import DISTINCT_VALUE_COLUMNS, value_lists
from trailkeeper.sources.polls import select_well_formed_fields, has_valid_shape
from trailkeeper.sources.table import WriteStep, Table
from trailkeeper.streaming.periods import PeriodTable
from trailkeeper.streaming.runner import compact_appends, start_stream

_UTC_TIMESTAMP_COLUMN = "event_timestamp_utc"
_COUNT_COLUMNS = ("event_count", "failure_count")

_WINDOW_TOTALS_SQL = """
    SELECT window_start, action_name, sum(event_count) AS event_count, sum(failure_count) AS failure_count
    FROM {rows} GROUP BY ALL
"""

_DELIVERY_TOTALS_SQL = """
    SELECT sessionid, entry_id, event_timestamp, sum(deliveries) AS deliveries,
        min(first_polled_at) AS first_polled_at, max(last_polled_at) AS last_polled_at
    FROM {rows} GROUP BY ALL
"""

# Spans that start in the same time slot, one idle timeout wide, always merge, so they are pre-aggregated.
# This limits the window functions to one row per slot, even for a pooled session.
_MERGED_SPANS_SQL = """
    WITH slots AS (
        SELECT sessionid, min(started_at) AS opened_at, max(ended_at) AS ended_at,
            sum(event_count) AS event_count, sum(failure_count) AS failure_count
        FROM {{rows}} GROUP BY sessionid, window(started_at, '{idle} microseconds')
    ), marked AS (
        SELECT *, opened_at - INTERVAL {idle} MICROSECONDS < max(ended_at) OVER (
            PARTITION BY sessionid ORDER BY opened_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS continues
        FROM slots
    ), started AS (
        SELECT *, max(IF(continues, NULL, opened_at)) OVER (PARTITION BY sessionid ORDER BY opened_at) AS started_at
        FROM marked
    )
    SELECT sessionid, started_at, max(ended_at) AS ended_at,
        sum(event_count) AS event_count, sum(failure_count) AS failure_count
    FROM started GROUP BY ALL
"""


def _counted(trail: DataFrame) -> DataFrame:
    return trail.withColumns(
        {
            "event_count": F.lit(1).cast("long"),
            "failure_count": is_failure().cast("long"),
        }
    )


def stream_activity_windows(
    trail: DataFrame,
    target: PeriodTable,
    width: timedelta = timedelta(minutes=5),
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Count events and failures per action in tumbling UTC windows of length `width`."""
    group_key = ["window_start", "action_name"]
    events_df = _counted(trail.filter(F.isnotnull(_UTC_TIMESTAMP_COLUMN)))
    stream_df = events_df.withColumn(
        "window_start", time_bucket_start(_UTC_TIMESTAMP_COLUMN, width)
    ).select(*group_key, *_COUNT_COLUMNS)

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        target.merge(batch_df, "window_start", step)

    return start_stream(
        stream_df,
        process_batch,
        target.create(stream_df, "window_start", _WINDOW_TOTALS_SQL).table,
        interval,
    )


def stream_value_lists(
    trail: DataFrame,
    replica_df: DataFrame,
    target: Table,
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Maintain the distinct user and action lists, seeded from the replica, with counts of streamed events."""
    stream_df = unpivot_columns(
        trail, ["event_timestamp"], DISTINCT_VALUE_COLUMNS
    ).selectExpr(
        "column_name AS list_name",
        "value AS list_value",
        "true AS is_new",
        "1L AS event_count",
        "event_timestamp AS last_seen",
    )
    if not target.exists():
        seed_exprs = [
            "false AS is_new",
            "0L AS event_count",
            "CAST(NULL AS timestamp_ntz) AS last_seen",
        ]
        target.append(value_lists(replica_df).selectExpr("*", *seed_exprs))

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        grouped_values = batch_df.unionByName(target.read()).groupBy(
            "list_name", "list_value"
        )
        target.once(step).replace(
            grouped_values.agg(
                F.bool_and("is_new").alias("is_new"),
                F.sum("event_count").alias("event_count"),
                F.max("last_seen").alias("last_seen"),
            )
        )

    return start_stream(stream_df, process_batch, target, interval)


def stream_dedup_polls(
    polls_df: DataFrame,
    target: PeriodTable,
    quarantine: Table,
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Deduplicate overlapping polls into one row per event, with its delivery count and first and last poll times."""
    # Fields remain strings here. Rows with an unparseable timestamp go to the null period.
    event_time = parse_timestamp_24h(F.col("event_timestamp"))

    def to_deliveries(df: DataFrame) -> DataFrame:
        delivery_exprs = [
            "1L AS deliveries",
            "polled_at AS first_polled_at",
            "polled_at AS last_polled_at",
        ]
        return select_well_formed_fields(df, EVENT_KEY).selectExpr(
            *EVENT_KEY, *delivery_exprs
        )

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        quarantine.once(step).append(batch_df.filter(~has_valid_shape()))
        target.merge(to_deliveries(batch_df), event_time, step)
        compact_appends(step, quarantine)

    return start_stream(
        polls_df,
        process_batch,
        target.create(to_deliveries(polls_df), event_time, _DELIVERY_TOTALS_SQL).table,
        interval,
    )


def stream_session_spans(
    trail: DataFrame,
    target: PeriodTable,
    idle: timedelta = timedelta(minutes=30),
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Track each session's activity spans, split at gaps of at least `idle`. A late event may merge two spans.

    A span may be stored across several periods, so read all periods to get complete spans.
    """
    events_df = _counted(trail.dropna(subset=["sessionid", _UTC_TIMESTAMP_COLUMN]))
    stream_df = events_df.selectExpr(
        "sessionid",
        f"{_UTC_TIMESTAMP_COLUMN} AS started_at",
        f"{_UTC_TIMESTAMP_COLUMN} AS ended_at",
        *_COUNT_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        target.merge(batch_df, "ended_at", step)

    target.create(stream_df, "ended_at", _MERGED_SPANS_SQL.format(idle=to_micros(idle)))
    return start_stream(stream_df, process_batch, target.table, interval)


def stream_failed_logon_alerts(
    trail: DataFrame,
    target: PeriodTable,
    at_least: int = 5,
    width: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Maintain an alert for each host and sliding UTC window with `at_least` or more failed logons.

    The distinct failed logons are also stored, to deduplicate them across micro-batches.
    """
    stream_df = trail.filter((F.col("action_name") == "LOGON") & is_failure()).dropna(
        subset=["userhost", _UTC_TIMESTAMP_COLUMN]
    )
    failed_logons = target.beside("refusals").create(
        stream_df, _UTC_TIMESTAMP_COLUMN, "SELECT DISTINCT * FROM {rows}"
    )

    def assign_windows(df: DataFrame) -> DataFrame:
        window = F.window(
            _UTC_TIMESTAMP_COLUMN,
            f"{to_micros(width)} microseconds",
            f"{to_micros(slide)} microseconds",
        )
        return df.select(
            ascii_lower("userhost").alias("userhost"),
            window["start"].alias("window_start"),
        )

    def build_alerts(df: DataFrame) -> DataFrame:
        counts_df = (
            assign_windows(df)
            .groupBy("userhost", "window_start")
            .agg(F.count("*").alias("failure_count"))
        )
        return counts_df.filter(F.col("failure_count") >= at_least)

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        if affected_periods := target.periods_of(
            assign_windows(batch_df), "window_start"
        ):
            failed_logons.merge(batch_df, _UTC_TIMESTAMP_COLUMN, step)
            # A window that starts in one period can extend into later ones.
            lookahead = target.width + width
            periods_to_read = {
                period
                for period in failed_logons.stored_periods()
                if any(
                    start <= period < start + lookahead for start in affected_periods
                )
            }
            alerts_df = target.within(
                build_alerts(failed_logons.read(periods_to_read)),
                "window_start",
                affected_periods,
            )
            target.replace(alerts_df, "window_start", affected_periods, step)

    return start_stream(
        stream_df,
        process_batch,
        target.create(build_alerts(stream_df), "window_start").table,
        interval,
    )
