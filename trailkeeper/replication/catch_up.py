"""Incremental replica catch-up in daily batches, with an all-or-nothing high-water mark check."""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.text import clean_text
from trailkeeper.functions.times import event_day, time_literal
from trailkeeper.operators.admission import high_water_mark, passes_gate
from trailkeeper.operators.enrich import attach_sql_text
from trailkeeper.replication.policies import mark_unranked
from trailkeeper.sources.replicas import scan_replica
from trailkeeper.sources.table import Table, get_partition_value
from trailkeeper.workspace import create_small_dataframe

_FINISHED_DAYS = "finished_days"


class DayOutcome(NamedTuple):
    """Row counts and resulting high-water mark for one daily batch."""

    event_day: date
    offered: int
    admitted: int
    mark_after: datetime


def catch_up_by_day(
    trail: DataFrame, base: DataFrame, target: Table, until: date | None = None
) -> DataFrame:
    """Process each pending day before `until` as one batch, and return the outcomes of all completed days.

    A day is loaded in full if its earliest event is after the high-water mark, and skipped otherwise.
    Admitted days are written by one Spark job and then committed one by one, each atomically with its
    checkpoint. An interrupted run resumes at the first day without a checkpoint.
    """
    watermark = high_water_mark(scan_replica(target))
    completed = finished_days(target)
    resume_at = completed[-1].event_day + timedelta(days=1) if completed else None
    outcomes = list(_gate_days(_events(trail, base, resume_at, until), watermark))

    # Days do not overlap, so every day after an admitted one is admitted too.
    first_admitted = next(
        (outcome.event_day for outcome in outcomes if outcome.admitted), None
    )
    folder_by_day = (
        _write_days(_events(trail, base, first_admitted, until), target)
        if first_admitted
        else {}
    )
    for outcome in outcomes:
        completed.append(outcome)
        checkpoint = [[str(value) for value in day] for day in completed]
        folders = [folder_by_day[str(outcome.event_day)]] if outcome.admitted else []
        target.commit(add=folders, progress={_FINISHED_DAYS: checkpoint})
    return create_small_dataframe(
        target.spark,
        completed,
        "event_day date, offered long, admitted long, mark_after timestamp_ntz",
    )


def finished_days(target: Table) -> list[DayOutcome]:
    """Return the daily outcomes checkpointed by previous runs, in date order."""
    return [
        DayOutcome(
            date.fromisoformat(day),
            int(offered),
            int(admitted),
            datetime.fromisoformat(watermark),
        )
        for day, offered, admitted, watermark in target.version().progress.get(
            _FINISHED_DAYS, ()
        )
    ]


def _events(
    trail: DataFrame, base: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    event_time = F.col("event_timestamp")
    in_range = event_time >= time_literal(start) if start else event_time.isNotNull()
    if end:
        in_range &= event_time < time_literal(end)
    return attach_sql_text(trail.filter(in_range), base.filter(in_range)).withColumn(
        "event_day", event_day()
    )


def _gate_days(events: DataFrame, watermark: datetime | None) -> Iterator[DayOutcome]:
    """Aggregate events by calendar day and check each day against the high-water mark."""
    daily_stats = events.groupBy("event_day").agg(
        F.count("*"), F.min("event_timestamp"), F.max("event_timestamp")
    )
    for day, row_count, min_timestamp, max_timestamp in sorted(daily_stats.collect()):
        is_admitted = passes_gate(min_timestamp, watermark)
        watermark = max_timestamp if is_admitted else watermark
        yield DayOutcome(day, row_count, row_count if is_admitted else 0, watermark)


def _write_days(events: DataFrame, target: Table) -> dict[str, str]:
    rows = mark_unranked(events).withColumn("sql_text", clean_text("sql_text"))
    return {
        get_partition_value(folder, "event_day"): folder
        for folder in target.write(rows, split_by=["event_day"])
    }
