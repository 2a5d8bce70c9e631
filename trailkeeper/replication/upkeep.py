"""Resumable nightly maintenance job for a page-appended replica."""

from datetime import timedelta

from trailkeeper.layouts import EVENT_KEY
from trailkeeper.operators.joins import compare_key_counts
from trailkeeper.replication import maintenance, policies
from trailkeeper.sources.files import Source, scan_base_store, scan_audit_trail
from trailkeeper.sources.table import Table, TableSubset

_PROGRESS_KEY = "upkeep"


def maintain_replica(
    source: Source,
    replica: Table,
    archive: Table,
    retention: timedelta = maintenance.RETENTION,
) -> dict[str, dict[str, int]]:
    """Load missing events, backfill SQL text, deduplicate and archive expired days. Returns row counts after each stage.

    Each completed stage is checkpointed in the replica, and an interrupted run resumes at its first incomplete stage.
    Archived events are not reloaded. A final check requires every event from the source and the initial replica to
    be in exactly one of the two tables. Only then are the files this run wrote and replaced vacuumed.

    Newly loaded events already have the source's text and a unique key, so backfill and compaction skip them.
    A run resumed after the load includes them, since text or duplicates may have arrived in the meantime.
    """
    trail = scan_audit_trail(source)
    base = scan_base_store(source)
    archive.layout = replica.create().layout
    archive.create()
    existing_subset = TableSubset(replica)
    replica_counter = _RowCounter(replica)
    archive_counter = _RowCounter(archive)

    def load_missing_events() -> None:
        existing_folders = replica.folders()
        # Cache the existing rows' count separately, so rewriting them does not force a recount of the new rows.
        replica_counter.count()
        policies.sync_by_event_key(trail, base, replica, archived=archive.read())
        existing_subset.spared = set(replica.folders()).difference(existing_folders)

    stages = {
        "load": load_missing_events,
        "backfill": lambda: (
            maintenance.backfill_sql_text(base, existing_subset)
            if existing_subset.folders()
            else None
        ),
        "compact": lambda: (
            maintenance.compact_replica(existing_subset)
            if existing_subset.folders()
            else None
        ),
        "expire": lambda: maintenance.expire_replica_rows(replica, archive, retention),
    }
    checkpoint = replica.version().progress.get(_PROGRESS_KEY)
    if not checkpoint or checkpoint["checked"]:
        checkpoint = {
            "started_from": replica.folders(),
            "finished": {},
            "checked": False,
        }
    for name, run_stage in stages.items():
        if name not in checkpoint["finished"]:
            run_stage()
            counts = {
                "replica_rows": replica_counter.count(),
                "archive_rows": archive_counter.count(),
            }
            checkpoint = checkpoint | {
                "finished": checkpoint["finished"] | {name: counts}
            }
            replica.commit(progress={_PROGRESS_KEY: checkpoint})

    key = list(EVENT_KEY)
    expected_keys = trail.select(key).union(
        replica.read(checkpoint["started_from"]).select(key)
    )
    keys_in_one_table = compare_key_counts(replica.read(), archive.read(), key).filter(
        "left_rows = 0 OR right_rows = 0"
    )
    if (
        violation_count := compare_key_counts(expected_keys, keys_in_one_table, key)
        .filter("right_rows = 0")
        .count()
    ):
        raise RuntimeError(
            f"{violation_count} events are in neither table or in both; no file was freed"
        )
    replica.commit(
        progress={_PROGRESS_KEY: checkpoint | {"started_from": [], "checked": True}}
    )
    replica.vacuum()
    archive.vacuum()
    return checkpoint["finished"]


class _RowCounter:
    """Incremental table row counter. Files are immutable, so a cached count is valid while all its folders remain."""

    def __init__(self, table: Table):
        self._table = table
        self._counts: dict[frozenset[str], int] = {}

    def count(self) -> int:
        folders = frozenset(self._table.folders())
        self._counts = {
            cached_folders: row_count
            for cached_folders, row_count in self._counts.items()
            if cached_folders <= folders
        }
        if uncached_folders := folders.difference(*self._counts):
            self._counts[uncached_folders] = self._table.read(
                sorted(uncached_folders)
            ).count()
        return sum(self._counts.values())
