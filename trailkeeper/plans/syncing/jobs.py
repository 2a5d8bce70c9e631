"""Jobs that replicate the trail into a working copy of a replica."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailkeeper.operators.admission import millisecond_key, session_key
from trailkeeper.operators.enrich import build_ranked_batch
from trailkeeper.replication import backlog, catch_up, policies, requests
from trailkeeper.sources.files import Folder, scan_base_store, scan_audit_trail
from trailkeeper.sources.table import Table
from trailkeeper.workspace import run_concurrently, create_small_dataframe


def sync_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest event of each session missing from the MySQL replica."""
    source = Folder(spark, data_dir)
    batch_df = policies.build_full_trail_batch(
        scan_audit_trail(source), scan_base_store(source), session_key()
    )
    return policies.sync_by_session(
        batch_df,
        source.working_copy("mysql_replica"),
        Table.scratch(spark, "quarantine"),
    )


def sync_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one event for each millisecond timestamp missing from the MySQL replica."""
    source = Folder(spark, data_dir)
    batch_df = policies.build_full_trail_batch(
        scan_audit_trail(source), scan_base_store(source), millisecond_key()
    )
    return policies.sync_by_timestamp(
        batch_df,
        source.working_copy("mysql_replica"),
        Table.scratch(spark, "quarantine"),
    )


def sync_append_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole ranked trail, with cleaned SQL text."""
    source = Folder(spark, data_dir)
    batch_df = build_ranked_batch(scan_audit_trail(source), scan_base_store(source))
    return policies.sync_append_all(batch_df, source.working_copy("pg_replica"))


def sync_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest page only if all of its rows are newer than the replica's high-water mark."""
    source = Folder(spark, data_dir)
    [(_, page_df)] = requests.fetch_pages(source, [1])
    return policies.sync_if_newer(page_df, source.working_copy("pg_replica"))


def sync_newer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every event after the replica's high-water mark."""
    source = Folder(spark, data_dir)
    return policies.sync_newer_rows(
        scan_audit_trail(source),
        scan_base_store(source),
        source.working_copy("pg_replica"),
    )


def sync_by_event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each event missing from the replica exactly once, including late-arriving events."""
    source = Folder(spark, data_dir)
    appended_df = policies.sync_by_event_key(
        scan_audit_trail(source),
        scan_base_store(source),
        source.working_copy("pg_replica"),
    )
    return appended_df.drop("rn", "rnum")


def run_sync_command(
    spark: SparkSession, data_dir: str, pages: Sequence[int] = (3, 2, 1, 1)
) -> DataFrame:
    """Report what `trailkeeper sync` writes for the same page requests under each of the four policies."""
    source = Folder(spark, data_dir)
    fetched_pages = requests.fetch_pages(source, pages)

    def run_policy(policy: str) -> list[requests.Receipt]:
        target = source.working_copy(requests.POLICIES[policy].replica)
        return list(
            requests.run_requests(
                policy, fetched_pages, target, Table.scratch(spark, "quarantine")
            )
        )

    policy_results = run_concurrently(spark, run_policy, list(requests.POLICIES))
    return create_small_dataframe(
        spark,
        [receipt for receipts in policy_results for receipt in receipts],
        requests.RECEIPT_LAYOUT,
    )


def catch_up_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trail in daily batches under the all-or-nothing high-water mark check and report each day."""
    source = Folder(spark, data_dir)
    return catch_up.catch_up_by_day(
        scan_audit_trail(source),
        scan_base_store(source),
        source.working_copy("pg_replica"),
    )


def replay_polls_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the session policy would write from a backlog of overlapping polls."""
    source = Folder(spark, data_dir)
    return backlog.replay_polls_by_session(
        source.read("polled_rows"), source.read("mysql_replica")
    )


def replay_gated_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which backlog polls pass the all-or-nothing check as accepted polls advance the high-water mark."""
    source = Folder(spark, data_dir)
    return backlog.replay_gated_polls(
        source.read("polled_rows"), source.read("pg_replica")
    )
