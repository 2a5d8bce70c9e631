"""Evaluate sync policies over a backlog of polls without processing the polls sequentially."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.times import (
    epoch_micros,
    parse_timestamp_exact,
    time_literal,
    to_millis,
)
from trailkeeper.operators.admission import high_water_mark
from trailkeeper.operators.graphs import find_reachable_nodes
from trailkeeper.operators.joins import first_row_per_missing_key
from trailkeeper.operators.ordering import newest_first
from trailkeeper.operators.sequences import time_chunk, with_running_aggregates
from trailkeeper.sources.polls import select_well_formed_fields
from trailkeeper.workspace import materialize

_POLL_ORDER = ["polled_at", "poll_id"]


def replay_polls_by_session(polls_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return the rows that the session policy would write, taking each new session from its earliest poll."""
    fields = ["sessionid", "event_timestamp", "entry_id", "os_username", "action_name"]
    valid_df = select_well_formed_fields(polls_df, fields)
    order = [*_POLL_ORDER, *newest_first(fields)]
    new_sessions_df = first_row_per_missing_key(
        valid_df.filter("sessionid IS NOT NULL"), replica_df, ["sessionid"], order
    )
    return new_sessions_df.unionByName(valid_df.filter("sessionid IS NULL"))


def replay_gated_polls(polls_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return each poll's row count, time range, all-or-nothing check result and resulting high-water mark."""
    event_time = parse_timestamp_exact(F.col("event_timestamp"))
    poll_ranges_df = (
        select_well_formed_fields(polls_df, ["event_timestamp"])
        .select(*_POLL_ORDER, event_time.alias("time"))
        .groupBy(_POLL_ORDER)
        .agg(
            F.count("time").alias("row_count"),
            to_millis(F.min("time")).alias("oldest"),
            to_millis(F.max("time")).alias("newest"),
        )
        .filter("row_count > 0")
    )
    return gate_polls(poll_ranges_df, high_water_mark(replica_df))


def gate_polls(
    poll_ranges_df: DataFrame, initial_watermark: datetime | None
) -> DataFrame:
    """Add `admitted` and `mark_after` to polls spanning `oldest` to `newest`, at millisecond precision.

    A poll is accepted if it starts after the high-water mark, which then advances to the poll's end.
    This looks sequential, but the mark is never behind the start of an earlier poll, so:

    - only a poll that starts later than all preceding polls is a candidate for acceptance;
    - a candidate that starts after all preceding polls have ended is always accepted;
    - the next accepted poll is the first candidate that starts after the previous accepted poll ends.

    The accepted polls therefore form chains, which `find_reachable_nodes` traverses in logarithmic time.
    """
    poll_ranges_df = materialize(poll_ranges_df)
    watermark_ms = to_millis(time_literal(initial_watermark))
    newer_polls_df = with_running_aggregates(
        poll_ranges_df.filter(F.col("oldest") > watermark_ms),
        [],
        _POLL_ORDER,
        time_chunk("polled_at"),
        latest_start=(F.max, F.col("oldest")),
        latest_end=(F.max, F.col("newest")),
    )
    candidates_df = newer_polls_df.filter(
        "latest_start IS NULL OR oldest > latest_start"
    ).selectExpr(
        "struct(polled_at, poll_id) AS node",
        "oldest",
        "newest",
        "latest_end IS NULL OR oldest > latest_end AS reached",
    )
    accepted_df = find_reachable_nodes(
        _with_next_candidate(materialize(candidates_df))
    ).selectExpr("node.*", "true AS admitted")

    flagged_df = poll_ranges_df.join(accepted_df, _POLL_ORDER, "left").fillna(
        {"admitted": False}
    )
    new_watermark = F.when(F.col("admitted"), F.col("newest"))
    watermarks_df = with_running_aggregates(
        flagged_df,
        [],
        _POLL_ORDER,
        time_chunk("polled_at"),
        mark_after=(F.max, new_watermark),
    )
    return watermarks_df.withColumn(
        "mark_after", F.coalesce(new_watermark, "mark_after", watermark_ms)
    )


def _with_next_candidate(candidates_df: DataFrame) -> DataFrame:
    """Link each candidate to the first one that starts after it ends, scanning range endpoints in reverse."""
    endpoints_df = candidates_df.selectExpr(
        "node", "reached", "stack(2, oldest, true, newest, false) AS (time, is_start)"
    )
    successors_df = with_running_aggregates(
        endpoints_df,
        [],
        [F.desc("time"), "is_start"],
        -epoch_micros(time_chunk("time")),
        successor=(F.min, F.when(F.col("is_start"), F.col("node"))),
    )
    return successors_df.filter("NOT is_start")
