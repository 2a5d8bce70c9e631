"""Upsert, backfill, deduplication and retention jobs for the page-appended replica.

Each job replaces data in one atomic commit, so an interruption leaves either the old rows or the new ones.
"""

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.text import clean_text
from trailkeeper.functions.times import event_day, time_literal
from trailkeeper.layouts import CORE_COLUMNS, EVENT_KEY, SQL_TEXT_JOIN_KEY
from trailkeeper.operators.admission import high_water_mark
from trailkeeper.operators.enrich import min_sql_text_per_key, select_sql_text
from trailkeeper.operators.joins import (
    join_null_safe,
    split_by_bloom_filter,
    anti_join_on_keys,
)
from trailkeeper.operators.ordering import ascending, first_row_per_key, time_key_first
from trailkeeper.replication.policies import mark_unranked
from trailkeeper.sources.table import Table, TableSubset, get_partition_value
from trailkeeper.workspace import is_broadcastable, join_side, stage

RETENTION = timedelta(days=14)

_PENDING_ARCHIVE_MOVE = "open_archive_move"


def upsert_replica(trail: DataFrame, replica: Table) -> DataFrame:
    """Insert missing events, update changed ones and retain those purged from the source.

    Returns the new table with `change_kind`: `inserted`, `updated`, `unchanged` or `retained`.
    """
    folders = replica.folders()
    existing = replica.read(folders)
    source = first_row_per_key(trail, EVENT_KEY, ascending(CORE_COLUMNS))
    payload_columns = [name for name in CORE_COLUMNS if name not in EVENT_KEY]
    payload = F.struct(*payload_columns)
    source_payload = F.col("fresh")
    change_kind = (
        F.when(source_payload.isNull(), "retained")
        .when(source_payload == payload, "unchanged")
        .otherwise("updated")
    )
    merged = (
        join_null_safe(
            existing,
            source.select(*EVENT_KEY, payload.alias("fresh")),
            EVENT_KEY,
            "left",
        )
        .withColumns(
            {"change_kind": change_kind, "fresh": F.coalesce(source_payload, payload)}
        )
        .select(*EVENT_KEY, "fresh.*", "sql_text", "rnum", "rn", "change_kind")
    )
    inserted = mark_unranked(anti_join_on_keys(source, existing, EVENT_KEY)).withColumn(
        "change_kind", F.lit("inserted")
    )
    return replica.replace(
        merged.unionByName(inserted, allowMissingColumns=True),
        folders,
        notes=["change_kind"],
    )


def backfill_sql_text(
    base: DataFrame, replica: Table | TableSubset, folders: Sequence[str] | None = None
) -> DataFrame:
    """Backfill SQL text that arrived after its event was replicated. Returns the table with `was_filled`.

    The join is limited to rows with null text and their matching source texts. Text rarely arrives
    very late, so a routine run can pass the replica's recent `folders` to rewrite only those.
    """
    folders = replica.folders() if folders is None else folders
    existing = replica.read(folders)
    has_text = F.col("sql_text").isNotNull()
    missing_text = existing.filter(~has_text).drop("sql_text")
    join_key = time_key_first(SQL_TEXT_JOIN_KEY)
    # A large base uses a sort-merge join even with few keys. Staging keeps the key aggregation out of the join tasks.
    prepare_keys = join_side if is_broadcastable(base) else stage
    matching_texts = (
        select_sql_text(base)
        .dropna()
        .join(
            prepare_keys(missing_text.select(join_key).distinct()),
            join_key,
            "left_semi",
        )
    )
    texts = join_side(min_sql_text_per_key(matching_texts), long_text=True)
    key_hash = F.xxhash64(*join_key)
    candidates, remaining = split_by_bloom_filter(
        existing,
        key_hash,
        texts.to(missing_text.select(join_key).schema).select(key_hash),
        among=~has_text,
    )
    joined = candidates.drop("sql_text").join(texts, join_key, "left")
    backfilled = joined.withColumns(
        {"sql_text": clean_text("sql_text"), "was_filled": has_text}
    )
    unchanged = remaining.withColumn("was_filled", F.lit(False))
    return replica.replace(
        unchanged.unionByName(backfilled), folders, notes=["was_filled"]
    )


def compact_replica(replica: Table | TableSubset) -> DataFrame:
    """Deduplicate rows that differ only in rank, keeping the lowest (`rn`, `rnum`). Returns the table with `copies`.

    Row hashes identify candidate duplicates. Only those rows are shuffled and compared in full.
    """
    dedup_columns = time_key_first([*CORE_COLUMNS, "sql_text"])
    min_rank = F.min(F.struct("rn", "rnum"))
    row_hash = F.xxhash64(*dedup_columns)
    folders = replica.folders()
    existing = replica.read(folders)
    candidates, unique_rows = split_by_bloom_filter(
        existing,
        row_hash,
        existing.groupBy(row_hash).count().filter("count > 1").drop("count"),
    )
    grouped = candidates.groupBy(*dedup_columns).agg(
        min_rank.alias("best"), F.count("*").alias("copies")
    )
    deduplicated = grouped.select(*dedup_columns, "best.*", "copies").union(
        unique_rows.select(*dedup_columns, "rn", "rnum", F.lit(1))
    )
    return replica.replace(deduplicated, folders, notes=["copies"])


def expire_replica_rows(
    replica: Table, archive: Table, retention: timedelta = RETENTION
) -> None:
    """Move days more than `retention` older than the replica's latest day to `archive`.

    Both tables end up partitioned by day, so later runs do not rewrite unexpired partitions.

    The move is recorded as pending on the replica, then the rows are committed to the archive, and only then
    removed from the replica, so every row is always in at least one table. If a pending move was interrupted,
    its rows are still in the replica, and the retry drops any copies it had already archived.
    """
    watermark = high_water_mark(replica.read())
    move_id = (
        replica.version().progress.get(_PENDING_ARCHIVE_MOVE)
        or f"move {uuid.uuid4().hex}"
    )
    replica.commit(progress={_PENDING_ARCHIVE_MOVE: move_id})
    replica_version = replica.version()
    archive_version = archive.version()

    cutoff_date = watermark.date() - retention if watermark else date.min
    candidate_folders = [
        f
        for f in replica_version.folders
        if (get_partition_value(f, "event_day") or "") < str(cutoff_date)
    ]
    rows = replica.read(candidate_folders).withColumn("event_day", event_day())
    is_expired = F.col("event_timestamp") < time_literal(cutoff_date)

    archived_folders = archive.write(rows.filter(is_expired), split_by=["event_day"])
    archive.commit(
        add=archived_folders,
        drop=archive_version.progress.get(move_id, ()),
        progress={move_id: archived_folders},
        after=archive_version,
    )
    retained_folders = (
        replica.write(
            rows.filter(~is_expired | is_expired.isNull()), split_by=["event_day"]
        )
        if archived_folders
        else candidate_folders
    )
    replica.commit(
        add=retained_folders,
        drop=candidate_folders,
        progress={_PENDING_ARCHIVE_MOVE: None},
        after=replica_version,
    )
