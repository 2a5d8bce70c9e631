"""Jobs that run a single replication step on a full table to preview its effect before running a policy."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper import layouts
from trailkeeper.functions import text, times
from trailkeeper.operators import (
    admission,
    columns,
    enrich,
    history,
    lookups,
    ordering,
    paging,
)
from trailkeeper.replication import requests, transfers
from trailkeeper.sources import files, replicas
from trailkeeper.sources.files import Folder
from trailkeeper.workspace import new_workspace_path, create_small_dataframe

_REFUSED_STATEMENTS = """
    SELECT SESSIONID, EVENT_TIMESTAMP, DBUSERNAME, RETURN_CODE, SQL_TEXT
    FROM {events}
    WHERE SQL_TEXT IS NOT NULL
"""


# Reading


def scan_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audit events with their declared schema."""
    return files.scan_audit_trail(Folder(spark, data_dir))


def scan_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the base store, which holds the full SQL text."""
    return files.scan_base_store(Folder(spark, data_dir))


def scan_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy audit trail."""
    return files.scan_legacy_trail(Folder(spark, data_dir))


def scan_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the PostgreSQL replica."""
    return replicas.scan_replica(Folder(spark, data_dir).working_copy("pg_replica"))


def query_source(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Query the source for failed statements, passing `since` as a SQL bind parameter."""
    failure_predicate = "EVENT_TIMESTAMP >= :since AND RETURN_CODE <> 0"
    return transfers.query_source(
        Folder(spark, data_dir),
        _REFUSED_STATEMENTS,
        {"since": since},
        failure_predicate,
    )


# Filtering and sorting


def filter_day(
    spark: SparkSession, data_dir: str, day: date | None = date(2025, 10, 21)
) -> DataFrame:
    """Return the events for `day`, or for today if `day` is None."""
    return enrich.filter_day(scan_trail(spark, data_dir), day)


def lookup_by_key(
    spark: SparkSession, data_dir: str, key: str = "sessionid", value: str = ""
) -> DataFrame:
    """Return the latest replica row where `key` equals `value`, which defaults to the most frequent value."""
    replica_df = Folder(spark, data_dir).read("mysql_replica")
    key_counts_df = (
        replica_df.dropna(subset=[key])
        .groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
    )
    return lookups.lookup_by_key(
        replica_df, key, value or key_counts_df.limit(1).select(key).scalar()
    )


def attach_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its SQL text."""
    return enrich.attach_sql_text(
        scan_trail(spark, data_dir), scan_base(spark, data_dir)
    )


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the trail in pagination order, newest first."""
    return ordering.sort_newest_first(scan_trail(spark, data_dir))


def rank_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's newest-first rank as `rn`."""
    return ordering.rank_newest_first(scan_trail(spark, data_dir))


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an oldest-first row number, `rnum`, to the legacy trail."""
    legacy_df = scan_legacy(spark, data_dir)
    return ordering.number_rows(
        legacy_df, ordering.ascending(legacy_df.columns, paging.LEGACY_ORDER), "rnum"
    )


def filter_rank_range(
    spark: SparkSession, data_dir: str, first: int = 1, last: int = paging.PAGE_SIZE
) -> DataFrame:
    """Return the replica rows whose rank at fetch time was between `first` and `last`."""
    return paging.filter_rank_range(
        Folder(spark, data_dir).read("pg_replica"), first, last
    )


# Deduplication and incremental filtering


def anti_join_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events whose session is not in the MySQL replica."""
    return admission.anti_join_session(
        scan_trail(spark, data_dir), Folder(spark, data_dir).read("mysql_replica")
    )


def anti_join_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events whose millisecond timestamp is not in the MySQL replica."""
    return admission.anti_join_timestamp(
        scan_trail(spark, data_dir), Folder(spark, data_dir).read("mysql_replica")
    )


def anti_join_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup requests whose UUID is not in the MySQL replica."""
    source = Folder(spark, data_dir)
    return admission.anti_join_uuid(
        source.read("lookup_requests"), source.read("mysql_replica")
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest event per session, keeping all events that have no session."""
    return admission.deduplicate_by_key(
        rank_newest_first(spark, data_dir), admission.session_key()
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp in the PostgreSQL replica."""
    max_timestamp = admission.high_water_mark(
        Folder(spark, data_dir).read("pg_replica")
    )
    return create_small_dataframe(
        spark, [(max_timestamp,)], "high_water_mark timestamp_ntz"
    )


def gate_batch(spark: SparkSession, data_dir: str, page: int = 2) -> DataFrame:
    """Apply the all-or-nothing high-water mark check to one page and return the accepted rows."""
    source = Folder(spark, data_dir)
    [(_, batch_df)] = requests.fetch_pages(source, [page])
    return admission.gate_batch(batch_df, source.read("pg_replica"))


# Column transformations


def text_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each statement to the length that a replica stores."""
    return _transform_sql_text(spark, data_dir, text.text_prefix("sql_text"))


def replace_nul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace U+0000 in each untruncated statement."""
    return _transform_sql_text(spark, data_dir, text.replace_nul("sql_text"))


def strip_after_keyword(
    spark: SparkSession, data_dir: str, keyword: str = "UNLOCK"
) -> DataFrame:
    """Strip the whitespace after `keyword` in each untruncated statement."""
    return _transform_sql_text(
        spark, data_dir, text.strip_after_keyword("sql_text", keyword)
    )


def _transform_sql_text(
    spark: SparkSession, data_dir: str, text_expr: Column
) -> DataFrame:
    return scan_base(spark, data_dir).select(
        *layouts.SQL_TEXT_JOIN_KEY, text_expr.alias("sql_text")
    )


def parse_timestamp_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lookup requests' 24-hour timestamps into `parsed_time`."""
    requests_df = Folder(spark, data_dir).read("lookup_requests")
    return requests_df.withColumn(
        "parsed_time", times.parse_timestamp_24h(F.col("event_time"))
    )


def parse_timestamp_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lookup requests' 12-hour timestamps into `parsed_time`."""
    requests_df = Folder(spark, data_dir).read("lookup_requests")
    return requests_df.withColumn(
        "parsed_time", times.parse_timestamp_12h(F.col("event_time"))
    )


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's key and event date."""
    return scan_trail(spark, data_dir).select(
        *layouts.EVENT_KEY, times.event_day().alias("event_day")
    )


def to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's key and the millisecond timestamp that policies use for comparison."""
    return scan_trail(spark, data_dir).select(
        *layouts.EVENT_KEY, times.to_millis("event_timestamp").alias("event_ms")
    )


# Writing


def drop_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PostgreSQL replica without `rn`, which is not in the MySQL replica schema."""
    return columns.drop_rank(Folder(spark, data_dir).read("pg_replica"))


def with_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a new UUID to each row returned by `drop_rank`."""
    return columns.with_uuid(drop_rank(spark, data_dir))


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder and cast the `with_uuid` output to the MySQL replica schema, dropping rows over its length limits."""
    valid_df, _ = columns.split_overlong_rows(
        with_uuid(spark, data_dir), layouts.MYSQL_MAX_LENGTHS
    )
    return columns.conform(valid_df, layouts.MYSQL_REPLICA, layouts.MYSQL_MAX_LENGTHS)


def create_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a replica with the MySQL replica schema, seeded from existing files."""
    seed_path = Folder(spark, data_dir).location("mysql_replica")
    return replicas.create_replica(
        spark, new_workspace_path(spark, "replica"), layouts.MYSQL_REPLICA, seed_path
    ).read()


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the `conform` output to the MySQL replica and return the written rows."""
    return replicas.append_by_name(
        conform(spark, data_dir), Folder(spark, data_dir).working_copy("mysql_replica")
    )


def append_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ranked wide trail rows (core columns and SQL text) to the PostgreSQL replica and return them."""
    source = Folder(spark, data_dir)
    records_df = source.read("wide_trail").select(*layouts.CORE_COLUMNS, "sql_text")
    ranked_df = ordering.rank_newest_first(records_df).withColumn("rnum", F.col("rn"))
    return replicas.append_columns(
        ranked_df, source.working_copy("pg_replica"), layouts.PG_REPLICA.names
    )


def append_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the wide trail and the much narrower legacy trail to a new 105-column archive and return it."""
    archive = replicas.create_replica(
        spark, new_workspace_path(spark, "archive"), layouts.WIDE
    )
    column_mapping = history.LEGACY_COLUMN_MAPPING | {
        "obj_name": "object_name",
        "priv_used": "system_privilege_used",
    }
    replicas.append_matching_columns(
        Folder(spark, data_dir).read("wide_trail"), archive
    )
    replicas.append_matching_columns(
        scan_legacy(spark, data_dir).withColumnsRenamed(column_mapping), archive
    )
    return archive.read()
