"""Check that streams restarted after a failure mid-batch produce the same rows as an uninterrupted run."""

import os
from collections import Counter
from datetime import timedelta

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
    write_parquet,
)
from trailkeeper import layouts
from trailkeeper.operators.admission import millisecond_key, session_key
from trailkeeper.plans import get_equivalent_sql
from trailkeeper.plans.streams import jobs
from trailkeeper.plans.syncing import jobs as syncing
from trailkeeper.replication import policies
from trailkeeper.sources.files import Folder, scan_base_store
from trailkeeper.sources.table import WriteStep, Table
from trailkeeper.streaming import replicate, runner, summaries
from trailkeeper.streaming.periods import PeriodTable
from trailkeeper.streaming.runner import read_parquet_stream, replay_table, start_stream


class LandingZone:
    """Per-table input directories where tests write Parquet files for streams to read."""

    def __init__(self, spark, path):
        self.spark, self.path, self.files = spark, path, 0

    def add(self, table, rows):
        self.files += 1
        write_parquet(
            self.path / table / f"{self.files}.parquet",
            layouts.SCHEMAS_BY_TABLE[table],
            rows,
        )

    def stream(self, table="unified_trail"):
        return read_parquet_stream(
            self.spark, str(self.path / table), layouts.SCHEMAS_BY_TABLE[table]
        )


def count_input_rows(query):
    """Wait for the query to finish and return its total input rows. Rows are counted once per scan."""
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def by_period(spark, tmp_path):
    """Return a table partitioned by hour, so windows and session spans often cross partition boundaries."""
    return PeriodTable(spark, str(tmp_path / "target"), timedelta(hours=1))


@pytest.fixture
def run_with_stops(landing, tangled):
    """Return a runner that streams the `tangled` tables in two halves, failing before each commit of the second."""

    def run(start_query, num_commits=1):
        for half in (0, 1):
            for table in ("unified_trail", "unified_base", "polled_rows"):
                landing.add(table, tangled[table][half::2])
            # Successful commits are skipped on restart, so later failures always target the second commit.
            for commit_number in ([1] + [2] * (num_commits - 1)) * half:
                with stopped_before_commit(commit_number):
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run


@pytest.mark.parametrize(
    "name, commits",
    [
        ("stream_activity_windows", 1),
        ("stream_session_spans", 1),
        ("stream_failed_logon_alerts", 2),
    ],
)
def test_summaries_recover_after_failure(
    landing, by_period, run_with_stops, tangled_dir, name, commits
):
    run_with_stops(
        lambda: getattr(summaries, name)(landing.stream(), by_period, interval=None),
        commits,
    )
    assert_matches_sql(
        by_period.read().toArrow(), get_equivalent_sql(getattr(jobs, name)), tangled_dir
    )


def test_value_lists_recover_after_failure(spark, landing, run_with_stops, tangled_dir):
    replica_df = Folder(spark, tangled_dir).read("pg_replica")
    target = Table.scratch(spark, "lists")
    run_with_stops(
        lambda: summaries.stream_value_lists(landing.stream(), replica_df, target, None)
    )
    assert_matches_sql(
        target.read().toArrow(),
        get_equivalent_sql(jobs.stream_value_lists),
        tangled_dir,
    )


def test_dedup_polls_recovers_after_failure(
    landing, by_period, quarantine, run_with_stops, tangled, tangled_dir
):
    run_with_stops(
        lambda: summaries.stream_dedup_polls(
            landing.stream("polled_rows"), by_period, quarantine, None
        ),
        2,
    )
    assert_matches_sql(
        by_period.read().toArrow(),
        get_equivalent_sql(jobs.stream_dedup_polls),
        tangled_dir,
    )
    assert quarantine.read().count() + sum(
        column(by_period.read(), "deliveries")
    ) == len(tangled["polled_rows"])


def test_append_all_recovers_after_failure(spark, landing, run_with_stops, tangled_dir):
    base_df = scan_base_store(Folder(spark, tangled_dir))
    target = Table.scratch(spark, "events")
    run_with_stops(
        lambda: replicate.stream_append_all(landing.stream(), base_df, target, None)
    )
    assert_matches_sql(
        target.read().toArrow(), get_equivalent_sql(jobs.stream_append_all), tangled_dir
    )


def test_attach_text_shuffles_events_once_and_writes_one_file_per_folder(
    as_if_large, tmp_path
):
    landing = LandingZone(as_if_large, tmp_path / "landing")
    events = make_large_events(4000, days=3)
    landing.add("unified_trail", events)
    landing.add("unified_base", [row | {"sql_text": "SELECT 1"} for row in events[::2]])
    target = PeriodTable(as_if_large, str(tmp_path / "target"))

    def run_stream():
        replicate.stream_attach_text(
            landing.stream(), landing.stream("unified_base"), target, None
        ).awaitTermination()

    assert measure_shuffle_bytes(
        as_if_large, run_stream
    ) < 1.5 * measure_baseline_shuffle_bytes(frame(as_if_large, layouts.TRAIL, events))
    assert to_multiset(target.read(), "sql_text", "matched") == {
        ("SELECT 1", True): 2000,
        (None, False): 2000,
    }
    assert len(target.read().inputFiles()) == len(target.table.folders())


def test_attach_text_is_idempotent_on_micro_batch_replay(
    landing, by_period, monkeypatch
):
    def run_stream():
        streams = landing.stream(), landing.stream("unified_base")
        replicate.stream_attach_text(*streams, by_period, None).awaitTermination()

    def start_with_replay(stream_df, process_batch, *args):
        return start_stream(
            stream_df,
            lambda *batch_args: [
                process_batch(*batch_args),
                process_batch(*batch_args),
            ],
            *args,
        )

    monkeypatch.setattr(replicate, "start_stream", start_with_replay)
    landing.add("unified_trail", [make_event(1, at())])
    for text in ("first", "late"):
        landing.add("unified_base", [make_event(1, at(), sql_text=text)])
        run_stream()
    assert column(by_period.read(), "sql_text") == ["first", "late"]


@pytest.mark.parametrize(
    "start, expected",
    [
        (
            replicate.stream_by_session,
            [("1", at(2), 1), (None, at(2), 2), (None, None, 1), ("2", at(days=-9), 4)],
        ),
        (
            replicate.stream_by_timestamp,
            [
                ("1", at(2), 1),
                ("1", at(1), 3),
                (None, None, 1),
                ("1", at(3), 2),
                ("2", at(days=-9), 4),
            ],
        ),
    ],
    ids=["session", "timestamp"],
)
def test_deduplication_keeps_row_from_first_micro_batch_per_key(
    spark, landing, quarantine, start, expected
):
    target = Table.scratch(spark, "replica", layout=layouts.MYSQL_REPLICA)
    base_df = frame(
        spark, layouts.BASE, [make_event(2, at(days=-9), sql_text="UNLOCK late")]
    )

    def run_stream():
        start(landing.stream(), base_df, target, quarantine, None).awaitTermination()

    landing.add(
        "unified_trail",
        [make_event(1, at(1)), make_event(1, at(2)), make_event(None, at(2))],
    )
    run_stream()
    oversized_event = make_event(3, at(0), terminal="t" * 51)
    landing.add(
        "unified_trail",
        [
            make_event(1, at(3)),
            make_event(2, at(days=-9)),
            make_event(None, None),
            oversized_event,
        ],
    )
    with stopped_before_commit(2):
        run_stream()
    run_stream()
    assert to_multiset(
        target.read(), "sessionid", "event_timestamp", "rnum"
    ) == Counter(expected)
    assert column(target.read(), "sql_text")[0] == "UNLOCK late"
    assert quarantine.read().count() == 1


def test_policy_scans_base_once_and_reads_each_route_from_its_own_partition(
    as_if_large, tmp_path, quarantine, monkeypatch
):
    landing = LandingZone(as_if_large, tmp_path / "landing")
    target = Table.scratch(as_if_large, "replica")
    oversized_events = [
        make_event(3, at(3), terminal="t" * 51),
        make_event(3, None, userhost="h" * 51),
    ]
    landing.add(
        "unified_trail",
        [make_event(1, at(1)), make_event(None, at(2)), make_event(2, None)] * 2
        + oversized_events,
    )
    base_rows = [make_event(1, at(1), sql_text=text) for text in ("b", "a", None)] + [
        make_event(None, at(2), sql_text="none")
    ]
    rows_scanned = as_if_large.sparkContext.accumulator(0)
    files_by_route = {}

    @F.udf("boolean")
    def count_row():
        rows_scanned.add(1)
        return True

    def policy_spy(batch_df, *args):
        files_by_route.update(batch_df.select("route", F.input_file_name()).collect())
        return policies.sync_by_timestamp(batch_df, *args)

    def run_stream():
        base_df = frame(as_if_large, layouts.BASE, base_rows).filter(
            count_row.asNondeterministic()()
        )
        replicate.stream_by_timestamp(
            landing.stream(), base_df, target, quarantine, None
        ).awaitTermination()

    monkeypatch.setattr(replicate, "sync_by_timestamp", policy_spy)
    run_stream()
    assert rows_scanned.value == len(base_rows)
    assert len(files_by_route) == 3 and all(
        f"route={route}/" in file for route, file in files_by_route.items()
    )

    landing.add("unified_trail", [])
    run_stream()
    expected = [
        ("2", None, 1, None),
        ("2", None, 2, None),
        (None, at(2), 5, None),
        ("1", at(1), 7, "a"),
    ]
    assert to_multiset(
        target.read(), "sessionid", "event_timestamp", "rnum", "sql_text"
    ) == Counter(expected)
    assert to_multiset(quarantine.read(), "offending_column", "rnum") == {
        ("userhost", 3): 1,
        ("terminal", 4): 1,
    }
    conf_key, conf_value = policies.CONCURRENT_WRITERS_CONF
    assert as_if_large.conf.get(conf_key) != conf_value


def test_micro_batch_written_before_failure_is_not_duplicated_on_restart(
    spark, landing
):
    target = Table.scratch(spark, "events")
    landing.add("unified_trail", [make_event(None, None)])

    def process_batch(batch_df, step):
        target.once(step).append(batch_df)
        target.commit()

    with stopped_before_commit(2):
        start_stream(landing.stream(), process_batch, target, None).awaitTermination()
    start_stream(landing.stream(), process_batch, target, None).awaitTermination()
    assert target.read().count() == 1


def test_stream_periodically_compacts_small_appends(spark, tangled_dir, monkeypatch):
    monkeypatch.setattr(runner, "MERGE_EVERY", 2)
    source = Folder(spark, tangled_dir)
    target = Table.scratch(spark, "events")
    replicate.stream_append_all(
        replay_table(source, "unified_trail"), scan_base_store(source), target, None
    ).awaitTermination()
    assert len(target.folders()) == 2
    assert_matches_sql(
        target.read().toArrow(), get_equivalent_sql(jobs.stream_append_all), tangled_dir
    )


@pytest.mark.parametrize(
    "job, in_one_batch, key",
    [
        (jobs.stream_by_session, syncing.sync_by_session, session_key),
        (jobs.stream_by_timestamp, syncing.sync_by_timestamp, millisecond_key),
    ],
    ids=["session", "timestamp"],
)
def test_streaming_and_batch_jobs_write_same_keys(
    spark, tangled_dir, job, in_one_batch, key
):
    streamed_df = job(spark, tangled_dir)
    assert to_multiset(streamed_df.select(key())) == to_multiset(
        in_one_batch(spark, tangled_dir).select(key())
    )
    assert set(to_multiset(streamed_df, "uuid").values()) == {1}


def test_processing_time_trigger_picks_up_new_files(spark, landing):
    target = Table.scratch(spark, "events")
    landing.add("unified_trail", [make_event(1, at())])
    query = replicate.stream_append_all(
        landing.stream(), lambda: frame(spark, layouts.BASE), target, "1 second"
    )
    try:
        query.processAllAvailable()
        landing.add("unified_trail", [make_event(2, at())])
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(target.read(), "sessionid") == [1, 2]


def test_file_with_old_modification_time_is_not_skipped(spark, landing):
    target = Table.scratch(spark, "replica", layout=layouts.PG_REPLICA)
    base_df = frame(spark, layouts.BASE)
    for session_id in (1, 2):
        landing.add("unified_trail", [make_event(session_id, at())])
        if session_id == 2:
            os.utime(landing.path / "unified_trail" / "2.parquet", (86_400, 86_400))
        replicate.stream_append_all(
            landing.stream(), base_df, target, None
        ).awaitTermination()
    assert column(target.read(), "sessionid") == [1, 2]


def test_replay_table_emits_all_rows_across_micro_batches(spark, tangled_dir):
    source, batches = Folder(spark, tangled_dir), []
    stream_df = replay_table(source, "unified_trail")
    target = Table.scratch(spark, "unused")
    start_stream(
        stream_df,
        lambda batch_df, _: batches.append(to_multiset(batch_df)),
        target,
        None,
    ).awaitTermination()
    assert len(batches) == 3
    assert sum(batches, Counter()) == to_multiset(source.read("unified_trail"))


def test_changing_period_length_raises(spark, by_period):
    empty_df = frame(spark, layouts.TRAIL)
    by_period.create(empty_df, "event_timestamp")
    with pytest.raises(ValueError, match="another length"):
        PeriodTable(spark, by_period.table.path, timedelta(days=1)).create(
            empty_df, "event_timestamp"
        )


def test_write_amplification_stays_low_across_micro_batches_in_one_partition(
    spark, tmp_path
):
    target = PeriodTable(spark, str(tmp_path))
    target.create(
        frame(spark, layouts.TRAIL), "event_timestamp", "SELECT DISTINCT * FROM {rows}"
    )
    for batch_id in range(20):
        events = [make_event(9 * batch_id + n, at()) for n in range(10)]
        target.merge(
            frame(spark, layouts.TRAIL, events),
            "event_timestamp",
            WriteStep("test", batch_id),
        )
    assert column(PeriodTable(spark, str(tmp_path)).read(), "sessionid") == list(
        range(181)
    )
    assert (
        spark.read.parquet(str(tmp_path)).count() < 2 * 200
        and len(target.table.folders()) == 6
    )
