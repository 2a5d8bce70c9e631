"""Maintenance jobs that rewrite a working copy of the PostgreSQL replica."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper.replication import maintenance, upkeep
from trailkeeper.sources.files import Folder, scan_base_store, scan_audit_trail
from trailkeeper.sources.table import Table


def upsert_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source trail into the replica and return all rows with their merge outcome."""
    source = Folder(spark, data_dir)
    return maintenance.upsert_replica(
        scan_audit_trail(source), source.working_copy("pg_replica")
    ).drop("rnum", "rn")


def backfill_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving SQL text and return the updated replica."""
    source = Folder(spark, data_dir)
    return maintenance.backfill_sql_text(
        scan_base_store(source), source.working_copy("pg_replica")
    )


def compact_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated and overlapping pages and return the updated replica."""
    return maintenance.compact_replica(
        Folder(spark, data_dir).working_copy("pg_replica")
    )


def expire_replica_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows past the retention period and return live and archived rows, labeled by `tier`."""
    replica = Folder(spark, data_dir).working_copy("pg_replica")
    archive = Table.scratch(spark, "archive")
    maintenance.expire_replica_rows(replica, archive)
    return _union_tiers(replica, archive)


def maintain_replica(
    spark: SparkSession, data_dir: str, days: int = maintenance.RETENTION.days
) -> DataFrame:
    """Run the nightly load, backfill, compaction and expiry; return live and archived rows, labeled by `tier`."""
    source = Folder(spark, data_dir)
    replica = source.working_copy("pg_replica")
    archive = Table.scratch(spark, "archive")
    upkeep.maintain_replica(source, replica, archive, timedelta(days=days))
    return _union_tiers(replica, archive).drop("rnum", "rn")


def _union_tiers(replica: Table, archive: Table) -> DataFrame:
    live_df = replica.read().withColumn("tier", F.lit("live"))
    return live_df.union(archive.read().withColumn("tier", F.lit("archive")))
