"""Jobs that query the replicas and the source's auxiliary tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper.layouts import EVENT_KEY, TRAIL_VIEW_NAME
from trailkeeper.operators import lookups
from trailkeeper.replication.policies import sync_by_event_key
from trailkeeper.sources.files import Folder, scan_base_store, scan_audit_trail
from trailkeeper.sources.json_lines import export_json
from trailkeeper.workspace import new_workspace_path


def distinct_os_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct OS usernames in the PostgreSQL replica, using exact comparison."""
    return lookups.distinct_os_usernames(Folder(spark, data_dir).read("pg_replica"))


def distinct_action_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct action names in the PostgreSQL replica, using exact comparison."""
    return lookups.distinct_action_names(Folder(spark, data_dir).read("pg_replica"))


def distinct_values_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct users and actions in the MySQL replica, ignoring case and accents."""
    return lookups.value_lists(
        Folder(spark, data_dir).read("mysql_replica"), lookups.CI_AI_COLLATION
    )


def list_trail_columns(
    spark: SparkSession, data_dir: str, table: str = TRAIL_VIEW_NAME
) -> DataFrame:
    """List the audit trail's column names from the source's data dictionary."""
    return lookups.list_columns(
        Folder(spark, data_dir).read("column_dictionary"), table
    )


def latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica's latest row and its high-water mark."""
    return lookups.latest_record(Folder(spark, data_dir).read("pg_replica"))


def newest_per_user_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of replica events for each combination of user and action."""
    return lookups.newest_per_user_action(Folder(spark, data_dir).read("pg_replica"))


def parse_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lookup request's timestamp in 24-hour or 12-hour format, flagging invalid values."""
    parsed_df = lookups.parse_request_times(
        Folder(spark, data_dir).read("lookup_requests")
    )
    return parsed_df.select("request_id", "time_form", "parsed_time")


def lookup_replica_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest replica row for each requested session, timestamp and UUID."""
    source = Folder(spark, data_dir)
    return lookups.lookup_replica_rows(
        source.read("mysql_replica"), source.read("lookup_requests")
    )


def lookup_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the SQL text for each request by session and exact timestamp."""
    source = Folder(spark, data_dir)
    return lookups.lookup_sql_text(
        scan_base_store(source), source.read("lookup_requests")
    )


def export_mysql_replica(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Export the MySQL replica to `target` as JSON Lines and read it back."""
    return export_json(
        Folder(spark, data_dir).read("mysql_replica"),
        target or new_workspace_path(spark, "export"),
    )


def export_pg_replica(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Export the PostgreSQL replica to `target` as JSON Lines and read it back."""
    return export_json(
        Folder(spark, data_dir).read("pg_replica"),
        target or new_workspace_path(spark, "export"),
    )


def run_lookup_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every `trailkeeper lookup` on a freshly synced replica, labeling results with `lookup_name`."""
    source = Folder(spark, data_dir)
    replica = source.working_copy("pg_replica")
    sync_by_event_key(scan_audit_trail(source), scan_base_store(source), replica)
    result_dfs = (
        lookups.look_up(
            name, replica.read(), source.read("lookup_requests")
        ).withColumn("lookup_name", F.lit(name))
        for name in lookups.LOOKUPS
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs
    )
    return combined_df.select(
        "lookup_name", "request_id", *EVENT_KEY, "sql_text", "column_name"
    )
