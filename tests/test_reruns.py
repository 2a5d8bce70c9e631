"""Test that jobs that modify a replica can be interrupted before any commit and safely rerun."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    make_large_events,
    measure_baseline_shuffle_bytes,
    column,
    make_event,
    frame,
    measure_shuffle_bytes,
    stopped_before_commit,
    write_tables,
)
from trailkeeper import layouts
from trailkeeper.plans import get_equivalent_sql
from trailkeeper.plans.upkeep import jobs as upkeep_jobs
from trailkeeper.replication import catch_up, maintenance, upkeep
from trailkeeper.replication.rebuild import rebuild_trail
from trailkeeper.replication.users import append_with_defaults
from trailkeeper.sources.files import Folder, scan_base_store, scan_audit_trail
from trailkeeper.sources.polls import ingest_polled_rows
from trailkeeper.sources.table import Table


@pytest.fixture
def data(spark, tangled_dir):
    return Folder(spark, tangled_dir)


@pytest.fixture
def replica(data):
    return data.working_copy("pg_replica")


def test_catch_up_resumes_at_first_unfinished_day(spark, data):
    baseline_replica, interrupted_replica = (
        Table.scratch(spark, "replica", layout=layouts.PG_REPLICA).create()
        for _ in range(2)
    )
    trail = scan_audit_trail(data)
    base = scan_base_store(data)
    report = catch_up.catch_up_by_day(trail, base, baseline_replica)
    assert (
        sum(column(report, "admitted"))
        == sum(column(report, "offered"))
        == baseline_replica.read().count()
    )

    with stopped_before_commit(3):
        catch_up.catch_up_by_day(trail, base, interrupted_replica)
    assert len(catch_up.finished_days(interrupted_replica)) == 2
    assert (
        catch_up.catch_up_by_day(
            trail, base, interrupted_replica, until=date(2025, 10, 21)
        ).count()
        == 4
    )
    assert to_multiset(
        catch_up.catch_up_by_day(trail, base, interrupted_replica)
    ) == to_multiset(report)
    assert to_multiset(interrupted_replica.read()) == to_multiset(
        baseline_replica.read()
    )


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_interrupted_expiry_does_not_lose_or_duplicate_rows(spark, replica, commit):
    archive = Table.scratch(spark, "archive")
    expected_rows = to_multiset(replica.read())
    with stopped_before_commit(commit):
        maintenance.expire_replica_rows(replica, archive)
    assert to_multiset(replica.read()) == expected_rows

    expected_rows += to_multiset(
        replica.append(frame(spark, layouts.PG_REPLICA, [make_event(1, at(days=-99))]))
    )
    for _ in range(3):
        maintenance.expire_replica_rows(replica, archive)
        assert (
            to_multiset(archive.read()) + to_multiset(replica.read()) == expected_rows
        )
    assert (
        max(column(archive.read(), "event_timestamp"))
        < column(replica.read(), "event_timestamp")[0]
    )


def test_expiry_preserves_live_partitions_and_rows_from_other_replicas(spark):
    def make_daily_events(*day_offsets):
        return frame(
            spark, layouts.PG_REPLICA, [make_event(n, at(days=n)) for n in day_offsets]
        )

    first_replica, second_replica, archive = (
        Table.scratch(spark, "table") for _ in range(3)
    )
    for replica in (first_replica, second_replica):
        replica.append(make_daily_events(0, 1, 2, 15))
        maintenance.expire_replica_rows(replica, archive)
    retained_partitions = first_replica.folders(
        event_day=[at(days=2).date(), at(days=15).date()]
    )
    first_replica.append(make_daily_events(16))
    maintenance.expire_replica_rows(first_replica, archive)
    assert len(retained_partitions) == 2 and set(retained_partitions) < set(
        first_replica.folders()
    )
    assert column(first_replica.read(), "sessionid") == [2, 15, 16]
    assert column(archive.read(), "sessionid") == [0, 0, 1]


def test_maintenance_resumes_after_interruptions_and_vacuums_only_its_own_files(
    spark, data, replica, tangled_dir
):
    archive = Table.scratch(spark, "archive")

    def read_tiers():
        live_df = replica.read().withColumn("tier", F.lit("live"))
        return (
            live_df.union(archive.read().withColumn("tier", F.lit("archive")))
            .drop("rnum", "rn")
            .toArrow()
        )

    for commit, completed_stages in [
        (3, []),
        (4, ["load", "backfill"]),
        (5, ["load", "backfill", "compact"]),
    ]:
        with stopped_before_commit(commit):
            upkeep.maintain_replica(data, replica, archive)
        assert (
            list(replica.version().progress.get("upkeep", {}).get("finished", []))
            == completed_stages
        )
    for _ in range(2):
        counts = upkeep.maintain_replica(data, replica, archive)
        assert_matches_sql(
            read_tiers(), get_equivalent_sql(upkeep_jobs.maintain_replica), tangled_dir
        )
        assert not replica.unused_locations() and not archive.unused_locations()
    assert counts["load"] == counts["expire"]


def test_maintenance_shuffles_events_only_to_load_and_partition_by_day(
    as_if_large, tmp_path
):
    events = make_large_events(4000, days=20)
    base_rows = [row | {"sql_text": "SELECT 1"} for row in events[::40]]
    replica_rows = [
        row | {"rn": rank, "rnum": rank} for row in events[:100] for rank in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, unified_trail=events, unified_base=base_rows, pg_replica=replica_rows
    )

    def run_maintenance():
        tiers = upkeep_jobs.maintain_replica(as_if_large, data_dir)
        assert_matches_sql(
            tiers.toArrow(), get_equivalent_sql(upkeep_jobs.maintain_replica), data_dir
        )

    assert measure_shuffle_bytes(
        as_if_large, run_maintenance
    ) < 2.7 * measure_baseline_shuffle_bytes(
        scan_audit_trail(Folder(as_if_large, data_dir))
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_maintenance_rewrites_loaded_events_only_to_partition_by_day(
    as_if_large, tmp_path, monkeypatch, copies
):
    existing_events = [
        make_event(1, at(days=-20)),
        make_event(2, at()),
        make_event(None, at()),
        make_event(None, None),
    ]
    missing_events = [
        make_event(3, at(days=-20)),
        make_event(4, at()),
        make_event(2, at(), entry_id=1),
        make_event(None, at(1)),
        make_event(5, None),
    ]
    trail = existing_events + [row | {"terminal": "new"} for row in missing_events] * 2
    base_rows = [
        row | {"sql_text": "SELECT 1"}
        for row in existing_events[1:] + missing_events[2:]
    ] + [make_event(4, at(), sql_text="")]
    replica_rows = [
        row | {"rn": n, "rnum": n}
        for row in [*existing_events, make_event(2, at(), sql_text="kept")]
        for n in range(copies)
    ]
    data_dir = write_tables(
        tmp_path, unified_trail=trail, unified_base=base_rows, pg_replica=replica_rows
    )
    source = Folder(as_if_large, data_dir)
    empty_replica, archive = (
        Table.scratch(as_if_large, "table", layout=layouts.PG_REPLICA) for _ in range(2)
    )
    replica = source.working_copy("pg_replica") if replica_rows else empty_replica
    monkeypatch.setattr(Table, "vacuum", lambda table: 0)

    counts = upkeep.maintain_replica(source, replica, archive)

    tiers = upkeep_jobs._union_tiers(replica, archive).drop("rnum", "rn")
    assert_matches_sql(
        tiers.toArrow(), get_equivalent_sql(upkeep_jobs.maintain_replica), data_dir
    )
    loaded_count = len(replica_rows or existing_events) + len(missing_events)
    live_count = replica.read().count()
    archived_count = archive.read().count()
    expected = [
        (loaded_count, 0),
        (loaded_count, 0),
        (live_count + archived_count, 0),
        (live_count, archived_count),
    ]
    assert [
        (stage["replica_rows"], stage["archive_rows"]) for stage in counts.values()
    ] == expected
    assert replica.read(replica.unused_locations()).filter(
        "terminal = 'new'"
    ).count() == len(missing_events)


@pytest.mark.parametrize(
    "events", [[], [make_event(1, at())]], ids=["no events", "one event"]
)
def test_initial_maintenance_leaves_no_empty_data_directories(spark, tmp_path, events):
    replica, archive = (
        Table.scratch(spark, "table", layout=layouts.PG_REPLICA) for _ in range(2)
    )
    counts = upkeep.maintain_replica(
        Folder(spark, write_tables(tmp_path, unified_trail=events)), replica, archive
    )
    assert (
        list(counts.values()) == [{"replica_rows": len(events), "archive_rows": 0}] * 4
    )
    assert len(replica.folders()) == len(events)


def test_resumed_maintenance_handles_sql_text_and_duplicates_added_after_load(
    spark, tmp_path
):
    events = [make_event(1, at())]
    initial_source = Folder(
        spark, write_tables(tmp_path / "first", unified_trail=events)
    )
    updated_dir = write_tables(
        tmp_path / "later",
        unified_trail=events,
        unified_base=[make_event(1, at(), sql_text="late")],
    )
    replica = initial_source.working_copy("pg_replica")
    archive = Table.scratch(spark, "archive")
    with stopped_before_commit(4):
        upkeep.maintain_replica(initial_source, replica, archive)
    assert list(replica.version().progress["upkeep"]["finished"]) == ["load"]
    replica.append(replica.read())
    upkeep.maintain_replica(Folder(spark, updated_dir), replica, archive)
    assert column(replica.read(), "sql_text") == ["late"]


def test_backfill_copies_all_unfilled_rows_in_one_scan(as_if_large, tangled_dir):
    with patch.object(
        Table, "write", autospec=True, side_effect=Table.write
    ) as mock_write:
        backfilled = upkeep_jobs.backfill_sql_text(as_if_large, tangled_dir)
    assert_matches_sql(
        backfilled.toArrow(),
        get_equivalent_sql(upkeep_jobs.backfill_sql_text),
        tangled_dir,
    )
    plan = mock_write.call_args.args[1]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [audit_type") == 2


def test_maintenance_aborts_before_vacuum_on_data_loss(
    spark, data, replica, monkeypatch
):
    monkeypatch.setattr(
        maintenance,
        "compact_replica",
        lambda table: table.replace(table.read().filter("entry_id > 0")),
    )
    with pytest.raises(RuntimeError, match="no file was freed"):
        upkeep.maintain_replica(data, replica, Table.scratch(spark, "archive"))
    assert replica.unused_locations()


def test_rebuild_respects_source_precedence_and_overwrites_output(spark, tmp_path):
    rows_by_table = {"pg_replica": [make_event(1, at(), terminal="a")] * 2}
    rows_by_table["mysql_replica"] = [
        make_event("01", at(), terminal="b", sql_text="UNLOCK x"),
        make_event("1e0", at()),
    ]
    source = Folder(spark, write_tables(tmp_path, **rows_by_table))
    target, conflicts, quarantine = (Table.scratch(spark, "output") for _ in range(3))
    for precedence, terminal in [
        (["pg", "mysql"], "a"),
        (["mysql", "dump", "pg"], "b"),
    ]:
        rebuild_trail(source, target, conflicts, quarantine, precedence)
        rebuilt = to_multiset(
            target.read(),
            "terminal",
            "sql_text",
            "origin",
            "origin_count",
            "is_disputed",
        )
        assert rebuilt == {(terminal, "UNLOCKx", precedence[0], 2, True): 1}
        assert to_multiset(conflicts.read(), "origin", "terminal") == {
            ("pg", "a"): 1,
            ("mysql", "b"): 1,
        }
        assert to_multiset(quarantine.read(), "origin", "reason") == {
            ("mysql", "invalid sessionid"): 1
        }


REWRITE_OPERATIONS = {
    "upsert": lambda data, replica: maintenance.upsert_replica(
        scan_audit_trail(data), replica
    ),
    "backfill": lambda data, replica: maintenance.backfill_sql_text(
        scan_base_store(data), replica
    ),
    "compact": lambda data, replica: maintenance.compact_replica(replica),
}


@pytest.mark.parametrize("rewrite", REWRITE_OPERATIONS.values(), ids=REWRITE_OPERATIONS)
def test_rewrite_is_atomic_and_idempotent(data, replica, rewrite):
    before = to_multiset(replica.read())
    with stopped_before_commit(1):
        rewrite(data, replica)
    assert to_multiset(replica.read()) == before

    rewrite(data, replica)
    after = to_multiset(replica.read())
    assert after != before
    assert replica.read().schema == layouts.PG_REPLICA
    rewrite(data, replica)
    assert to_multiset(replica.read()) == after


def test_user_ids_auto_increment_across_loads(spark, data, quarantine):
    users = Table.scratch(spark, "users", layout=layouts.USERS)
    assert column(
        append_with_defaults(data.read("new_users"), users, quarantine), "id"
    ) == [1, 2, 3, 4]
    expected_reasons = {
        ("username is null",): 3,
        ("email is null",): 5,
        ("username is too long",): 2,
        ("email is too long",): 4,
    }
    assert to_multiset(quarantine.read(), "reason") == expected_reasons
    assert column(
        append_with_defaults(data.read("new_users").repartition(5), users, quarantine),
        "id",
    ) == [5, 6, 7, 8]
    assert users.read().filter("created_at IS NULL").isEmpty()


def test_every_polled_row_is_ingested_or_quarantined_unchanged(spark, data, quarantine):
    polls = data.read("polled_rows")
    landing = Table.scratch(spark, "landing")
    ingest_polled_rows(polls, landing, quarantine)
    assert set(column(quarantine.read(), "status")) == {"bad_shape", "bad_value"}
    assert (
        polls.exceptAll(quarantine.read().drop("status")).count()
        == landing.read().count()
    )
