"""Admission policies. Each appends a subset of a batch to a replica and returns the rows as written.

A `batch` is a page from `page_enriched` or a full trail from `build_ranked_batch`. Policies scan it more
than once, so materialize it if it is expensive to compute. Passing a precomputed `reach` saves one scan.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper import layouts
from trailkeeper.functions.text import clean_text
from trailkeeper.operators import admission
from trailkeeper.operators.columns import drop_rank, first_overlong_column, with_uuid
from trailkeeper.operators.enrich import min_sql_text_per_key, build_ranked_batch
from trailkeeper.operators.joins import (
    Reach,
    compare_key_counts,
    first_row_per_counted_key,
)
from trailkeeper.operators.ordering import newest_first, time_key_first
from trailkeeper.sources.replicas import (
    Target,
    append_by_name,
    append_columns,
    scan_replica,
)
from trailkeeper.sources.table import Table
from trailkeeper.workspace import stage

log = logging.getLogger(__name__)

_KEYED, _KEYLESS, _REJECTED = _ROUTES = "keyed", "keyless", "rejected"

# Let each task keep one file writer open per route, which avoids sorting rows by route before the write.
CONCURRENT_WRITERS_CONF = (
    "spark.sql.maxConcurrentOutputFileWriters",
    str(len(_ROUTES)),
)


def mark_unranked(df: DataFrame) -> DataFrame:
    """Set `rn` and `rnum` to 0, which marks rows that were not loaded as part of a page."""
    return df.withColumns({"rn": F.lit(0), "rnum": F.lit(0)})


def sync_by_session(
    batch: DataFrame, target: Target, quarantine: Table, reach: Reach | None = None
) -> DataFrame:
    """Append the first row of each session missing from the replica, and all rows with a null session.

    The policy is lossy: once a session is in the replica, its other events are never loaded.
    """
    key = admission.session_key()
    reach = reach or Reach(batch)
    return _append_new_rows(
        batch, key, reach.by_key(scan_replica(target), key), target, quarantine
    )


def sync_by_timestamp(
    batch: DataFrame, target: Target, quarantine: Table, reach: Reach | None = None
) -> DataFrame:
    """Append the first row of each millisecond missing from the replica, and all rows with a null timestamp."""
    key = admission.millisecond_key()
    reach = reach or Reach(batch)
    return _append_new_rows(
        batch,
        key,
        reach.by_key(reach.in_time(scan_replica(target)), key),
        target,
        quarantine,
    )


def build_routed_batch(trail: DataFrame, base: DataFrame, key: Column) -> DataFrame:
    """Build a ranked batch partitioned by route, so the policy using `key` reads each row only once."""
    return build_ranked_batch(trail, base, route=_route(trail, key))


def build_full_trail_batch(trail: DataFrame, base: DataFrame, key: Column) -> DataFrame:
    """Build a routed batch from a full trail. Fails before sorting if the row count would overflow `rnum`."""
    _check_rnum_overflow(trail.count())
    return build_routed_batch(trail, base, key)


def _route(df: DataFrame, key: Column) -> Column:
    """Classify each row as rejected (a value is too long), keyless (null key) or keyed."""
    too_long = first_overlong_column(df, layouts.MYSQL_MAX_LENGTHS).isNotNull()
    return F.when(too_long, _REJECTED).when(key.isNull(), _KEYLESS).otherwise(_KEYED)


def _check_rnum_overflow(max_rnum: int | None) -> None:
    if (max_rnum or 0) > layouts.MYSQL_LAST_POSITION:
        raise OverflowError(
            f"rnum cannot hold position {max_rnum}; load the trail in several batches"
        )


def _append_new_rows(
    batch: DataFrame,
    key: Column,
    existing: DataFrame,
    target: Target,
    quarantine: Table,
) -> DataFrame:
    """Deduplicate and append new rows. Overlong rows are quarantined first, so they never displace a valid row."""
    _check_rnum_overflow(batch.agg(F.max("rnum")).collect()[0][0])
    route = F.col("route") if "route" in batch.columns else _route(batch, key)
    columns = layouts.PG_REPLICA.names
    offending_column = first_overlong_column(batch, layouts.MYSQL_MAX_LENGTHS)
    rejected = batch.filter(route == _REJECTED).select(
        *columns, offending_column.alias("offending_column")
    )
    quarantine.append(rejected.hint("rebalance", "offending_column"))
    keyed, keyless = (
        batch.filter(route == route_name).select(columns)
        for route_name in (_KEYED, _KEYLESS)
    )
    admitted = admission.deduplicate_keyed_rows(
        keyed, key, unless_in=existing
    ).unionByName(keyless)
    return append_by_name(with_uuid(drop_rank(admitted)), target)


def sync_append_all(batch: DataFrame, target: Target) -> DataFrame:
    """Append every row with cleaned SQL text. Not idempotent: a rerun appends duplicates."""
    cleaned = batch.withColumn("sql_text", clean_text("sql_text"))
    return append_columns(cleaned, target.create(), layouts.PG_REPLICA.names)


def sync_if_newer(
    batch: DataFrame,
    target: Target,
    mode: admission.GateMode = "batch",
    bootstrap: bool = False,
) -> DataFrame:
    """Append the batch only if all its rows are newer than the replica. See `gate_batch`."""
    admitted = admission.gate_batch(batch, scan_replica(target), mode, bootstrap)
    if admitted.isEmpty():
        log.info("nothing added: the batch is not newer than the replica")
        return target.read().limit(0)
    appended = sync_append_all(admitted, target)
    log.info("rows added: the batch is newer than the replica")
    return appended


def sync_newer_rows(trail: DataFrame, base: DataFrame, target: Target) -> DataFrame:
    """Append events after the replica's high-water mark, or all timestamped events if it has none.

    The filter is pushed down to both scans, so cost scales with the new rows. Late-arriving events are missed.
    """
    watermark = admission.high_water_mark(scan_replica(target))
    batch = build_ranked_batch(
        admission.filter_after_watermark(trail, watermark),
        admission.filter_after_watermark(base, watermark),
    )
    return sync_append_all(batch, target)


def sync_by_event_key(
    trail: DataFrame,
    base: DataFrame,
    target: Target,
    key: Sequence[str] = layouts.EVENT_KEY,
    archived: DataFrame | None = None,
) -> DataFrame:
    """Append one row per `key` missing from both the replica and `archived`, including late-arriving events.

    Missing keys are found by scanning only the key columns. Full rows and SQL text are then read for those keys.
    """
    existing = scan_replica(target)
    key = time_key_first(key)
    key_counts = compare_key_counts(
        trail, existing if archived is None else existing.unionByName(archived), key
    )
    missing_keys = stage(
        key_counts.filter("right_rows = 0").select(
            *key, F.col("left_rows").alias("count")
        )
    )
    if missing_keys.isEmpty():
        return existing.limit(0)
    if "event_timestamp" in key:
        reach = Reach(missing_keys)
        trail = reach.in_time(trail, with_null_times=True)
        base = reach.at_times(base)
    missing_rows = first_row_per_counted_key(
        trail,
        missing_keys,
        key,
        newest_first(trail.columns),
        joined_on=layouts.SQL_TEXT_JOIN_KEY,
    )
    batch = missing_rows.join(
        min_sql_text_per_key(base), time_key_first(layouts.SQL_TEXT_JOIN_KEY), "left"
    )
    return sync_append_all(mark_unranked(batch), target)
