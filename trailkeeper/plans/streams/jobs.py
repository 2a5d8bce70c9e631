"""Jobs that replay stored tables as streams of several micro-batches and return the final target contents."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailkeeper.operators.admission import millisecond_key
from trailkeeper.sources.files import Folder, scan_base_store
from trailkeeper.sources.table import Table
from trailkeeper.streaming import replicate, summaries
from trailkeeper.streaming.periods import PeriodTable
from trailkeeper.streaming.runner import replay_table
from trailkeeper.workspace import new_workspace_path


def stream_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one event per new session into the replica and return the appended rows."""
    return _run_and_read_appended(replicate.stream_by_session, Folder(spark, data_dir))


def stream_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one event per new millisecond timestamp into the replica and return the appended rows."""
    appended_df = _run_and_read_appended(
        replicate.stream_by_timestamp, Folder(spark, data_dir)
    )
    return appended_df.select(millisecond_key().alias("event_ms"), "*")


def _run_and_read_appended(
    start: Callable[..., StreamingQuery], source: Folder
) -> DataFrame:
    target = source.working_copy("mysql_replica")
    quarantine = Table.scratch(source.spark, "quarantine")
    existing_folders = set(target.folders())
    start(
        _trail_stream(source),
        scan_base_store(source),
        target,
        quarantine,
        interval=None,
    ).awaitTermination()
    return target.read(
        [folder for folder in target.folders() if folder not in existing_folders]
    )


def stream_append_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every incoming event exactly once, with cleaned SQL text."""
    source = Folder(spark, data_dir)
    target = Table.scratch(spark, "events")
    replicate.stream_append_all(
        _trail_stream(source), scan_base_store(source), target, interval=None
    ).awaitTermination()
    return target.read()


def stream_attach_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event and SQL text streams, allowing either side to arrive first."""
    source = Folder(spark, data_dir)
    target = PeriodTable(spark, new_workspace_path(spark, "paired"))
    base_stream = replay_table(source, "unified_base")
    replicate.stream_attach_text(
        _trail_stream(source), base_stream, target, interval=None
    ).awaitTermination()
    return target.read()


def stream_dedup_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of overlapping polls to one row per event."""
    poll_stream = replay_table(Folder(spark, data_dir), "polled_rows")
    target = PeriodTable(spark, new_workspace_path(spark, "delivered"))
    quarantine = Table.scratch(spark, "quarantine")
    summaries.stream_dedup_polls(
        poll_stream, target, quarantine, interval=None
    ).awaitTermination()
    return target.read()


def stream_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the distinct user and action lists as events arrive."""
    source = Folder(spark, data_dir)
    target = Table.scratch(spark, "value-lists")
    replica_df = source.read("pg_replica")
    summaries.stream_value_lists(
        _trail_stream(source), replica_df, target, interval=None
    ).awaitTermination()
    return target.read()


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming events and failures per action in five-minute windows."""
    return _run_and_read_summary(
        summaries.stream_activity_windows, Folder(spark, data_dir)
    )


def stream_session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session into activity windows using a 30-minute inactivity gap."""
    return _run_and_read_summary(
        summaries.stream_session_spans, Folder(spark, data_dir)
    )


def stream_failed_logon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for hosts with five or more failed logons within ten minutes."""
    return _run_and_read_summary(
        summaries.stream_failed_logon_alerts, Folder(spark, data_dir)
    )


def _run_and_read_summary(
    start: Callable[..., StreamingQuery], source: Folder
) -> DataFrame:
    target = PeriodTable(source.spark, new_workspace_path(source.spark, "summary"))
    start(_trail_stream(source), target, interval=None).awaitTermination()
    return target.read()


def _trail_stream(source: Folder) -> DataFrame:
    return replay_table(source, "unified_trail")
