import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, column, make_event, frame, settings
from trailkeeper import layouts
from trailkeeper.operators import admission, joins
from trailkeeper.replication import policies
from trailkeeper.sources.replicas import append_columns, create_replica

# Input page, sorted newest first, to sync to a replica that already contains session 1 at noon.
PAGE = [
    (2, at(5.0009)),
    (3, at(5.0001)),
    (2, at(4)),
    (None, at(3)),
    (None, at(2)),
    (1, at(1)),
    (4, at(0.0009)),
]


def page(spark, rows=PAGE):
    records = [
        make_event(*row, rn=rn, rnum=rn, sql_text="UNLOCK x")
        for rn, row in enumerate(rows, start=1)
    ]
    return frame(spark, layouts.PG_REPLICA, records)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def keyed(spark, tmp_path):
    replica = create_replica(spark, str(tmp_path / "keyed"), layouts.MYSQL_REPLICA)
    replica.append(
        frame(
            spark, layouts.MYSQL_REPLICA, [make_event("1", at(), rnum=0, uuid="first")]
        )
    )
    return replica


@pytest.fixture
def empty(spark, tmp_path):
    return create_replica(spark, str(tmp_path / "paged"), layouts.PG_REPLICA)


@pytest.fixture
def paged(spark, empty):
    empty.append(
        frame(
            spark,
            layouts.PG_REPLICA,
            [make_event(1, at(), rn=0, rnum=0), make_event(1, None, rn=0, rnum=0)],
        )
    )
    return empty


def test_individual_anti_join_and_deduplication_steps(spark, keyed):
    batch, target_df = page(spark), keyed.read()
    assert column(admission.anti_join_session(batch, target_df), "rn") == [
        1,
        2,
        3,
        4,
        5,
        7,
    ]
    assert column(admission.anti_join_timestamp(batch, target_df), "rn") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert column(
        admission.deduplicate_by_key(batch, admission.session_key()), "rn"
    ) == [1, 2, 4, 5, 6, 7]
    assert admission.anti_join_uuid(batch, target_df).count() == 7
    assert admission.anti_join_uuid(target_df, target_df).count() == 0


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_sync_by_session_reinserts_only_null_session_rows(
    spark, keyed, quarantine, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    assert column(policies.sync_by_session(page(spark), keyed, quarantine), "rnum") == [
        1,
        2,
        4,
        5,
        7,
    ]
    assert column(policies.sync_by_session(page(spark), keyed, quarantine), "rnum") == [
        4,
        5,
    ]
    assert column(keyed.read(), "rnum") == [0, 1, 2, 4, 4, 5, 5, 7]


def test_sync_by_timestamp_deduplicates_by_millisecond_and_returns_stored_uuids(
    spark, keyed, quarantine
):
    inserted = policies.sync_by_timestamp(page(spark), keyed, quarantine)
    assert column(inserted, "rnum") == [1, 3, 4, 5, 6]
    assert {uuid.UUID(value).version for value in column(inserted, "uuid")} == {4}
    assert policies.sync_by_timestamp(page(spark), keyed, quarantine).isEmpty()
    assert to_multiset(keyed.read().filter("rnum > 0")) == to_multiset(inserted)


def test_quarantined_row_is_excluded_from_session_deduplication(
    spark, keyed, quarantine
):
    rows = [
        make_event(9, at(2), rn=1, rnum=1, terminal="t" * 51),
        make_event(9, at(1), rn=2, rnum=2),
    ]
    assert column(
        policies.sync_by_session(
            frame(spark, layouts.PG_REPLICA, rows), keyed, quarantine
        ),
        "rnum",
    ) == [2]
    assert to_multiset(quarantine.read(), "rnum", "offending_column") == {
        (1, "terminal"): 1
    }


def test_sync_append_all_inserts_all_rows_on_every_run(spark, paged):
    for _ in range(2):
        assert to_multiset(
            policies.sync_append_all(page(spark), paged), "sql_text"
        ) == {("UNLOCKx",): 7}
    assert paged.read().count() == 16


def test_sync_if_newer_skips_batch_with_any_stale_row(spark, paged):
    assert policies.sync_if_newer(page(spark), paged).count() == 0
    assert policies.sync_if_newer(page(spark, PAGE[:6]), paged).count() == 6
    assert policies.sync_if_newer(page(spark, PAGE[:6]), paged).count() == 0
    assert paged.read().count() == 8


def test_sync_if_newer_applies_watermark_per_row_in_row_mode(spark, paged):
    assert column(policies.sync_if_newer(page(spark), paged, mode="row"), "rn") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_sync_if_newer_requires_bootstrap_for_empty_replica(spark, empty):
    assert policies.sync_if_newer(page(spark), empty).count() == 0
    assert (
        policies.sync_if_newer(page(spark, [(1, None)]), empty, bootstrap=True).count()
        == 0
    )
    assert policies.sync_if_newer(page(spark), empty, bootstrap=True).count() == 7


def test_incremental_sync_bootstraps_and_event_key_sync_loads_late_rows(spark, empty):
    events = [make_event(1, at(5)), make_event(2, None)]
    base = frame(spark, layouts.BASE)
    assert column(
        policies.sync_newer_rows(frame(spark, layouts.TRAIL, events), base, empty),
        "sessionid",
    ) == [1]
    updated_trail = frame(spark, layouts.TRAIL, events + [make_event(3, at(1))] * 2)
    assert policies.sync_newer_rows(updated_trail, base, empty).isEmpty()
    assert column(
        policies.sync_by_event_key(updated_trail, base, empty), "sessionid"
    ) == [2, 3]
    assert policies.sync_by_event_key(updated_trail, base, empty).isEmpty()


def test_sync_by_event_key_accepts_custom_key(spark, paged):
    trail = frame(
        spark,
        layouts.TRAIL,
        [make_event(1, at(9)), make_event(2, at(1)), make_event(2, at(2))],
    )
    inserted = policies.sync_by_event_key(
        trail, frame(spark, layouts.BASE), paged, key=["sessionid"]
    )
    assert to_multiset(inserted, "sessionid", "event_timestamp") == {(2, at(2)): 1}


def test_sync_does_not_read_sql_text_when_no_rows_are_missing(spark, paged):
    unreadable_base = frame(spark, layouts.BASE, [make_event(1, at())]).withColumn(
        "sql_text", F.raise_error("text was read")
    )
    version = paged.version()
    assert policies.sync_by_event_key(
        frame(spark, layouts.TRAIL, [make_event(1, at())]), unreadable_base, paged
    ).isEmpty()
    assert paged.version() == version


def test_row_number_int32_overflow_raises_before_any_write(
    spark, keyed, quarantine, monkeypatch
):
    with pytest.raises(OverflowError):
        policies.sync_by_session(
            page(spark).withColumn("rnum", F.lit(2**31)), keyed, quarantine
        )
    assert not quarantine.exists()
    monkeypatch.setattr(layouts, "MYSQL_LAST_POSITION", 6)
    with pytest.raises(OverflowError):
        policies.build_full_trail_batch(
            page(spark), frame(spark, layouts.BASE), admission.session_key()
        )


@pytest.mark.parametrize("listed", [["sessionid"], ["sessionid", "rn", "rnum"]])
def test_replica_rejects_null_rank_columns(spark, empty, listed):
    with pytest.raises(Exception, match="must not be null"):
        append_columns(
            frame(spark, layouts.PG_REPLICA, [make_event(1, at(), rn=1)]), empty, listed
        )
    assert empty.read().isEmpty()


def test_large_batch_files_are_partitioned_by_route(spark, keyed, quarantine):
    trail = frame(
        spark,
        layouts.TRAIL,
        [
            make_event(2, at(3)),
            make_event(None, at(2)),
            make_event(3, at(1), terminal="t" * 51),
        ],
    )
    batch = policies.build_full_trail_batch(
        trail, frame(spark, layouts.BASE), admission.session_key()
    )
    assert all(
        f"route={route}/" in file
        for route, file in batch.select("route", F.input_file_name()).collect()
    )
    assert column(policies.sync_by_session(batch, keyed, quarantine), "rnum") == [1, 2]
    assert to_multiset(quarantine.read(), "rnum", "offending_column") == {
        (3, "terminal"): 1
    }
