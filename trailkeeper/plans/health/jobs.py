"""Jobs that check source data quality and reconcile the replica against the source."""

from pyspark.sql import DataFrame, SparkSession

from trailkeeper.reports import losses, profiling, reconciliation, seals
from trailkeeper.sources.files import Folder, scan_base_store, scan_audit_trail
from trailkeeper.sources.table import Table


def reconcile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate events in the replica, by day."""
    source = Folder(spark, data_dir)
    return reconciliation.reconcile_daily(
        scan_audit_trail(source), source.read("pg_replica")
    )


def find_altered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replica values that differ from the source, a sign of tampering or a faulty load."""
    source = Folder(spark, data_dir)
    return reconciliation.find_altered_rows(
        scan_audit_trail(source), source.read("pg_replica")
    )


def seal_replica_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store daily checksums so the replica can be verified without the source."""
    return Table.scratch(spark, "seals").replace(
        seals.compute_daily_checksums(Folder(spark, data_dir).read("pg_replica"))
    )


def broken_seals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily checksums that do not match a later snapshot of the replica."""
    return seals.find_checksum_mismatches(
        Folder(spark, data_dir).read("pg_replica_later"),
        seal_replica_days(spark, data_dir),
    )


def missing_entry_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each session's entry IDs at the source and report how much of each the replica covers."""
    source = Folder(spark, data_dir)
    return reconciliation.missing_entry_ranges(
        scan_audit_trail(source), source.read("pg_replica")
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replication lag by database and instance."""
    source = Folder(spark, data_dir)
    return reconciliation.replication_lag(
        scan_audit_trail(source), source.read("pg_replica")
    )


def admission_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each key-based policy would drop, by day."""
    return losses.admission_loss_report(scan_audit_trail(Folder(spark, data_dir)))


def poll_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that single-page polling would miss at 10-second and 5-minute intervals."""
    return losses.poll_overflow(scan_audit_trail(Folder(spark, data_dir)))


def missed_by_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the recorded polls actually missed, by day."""
    source = Folder(spark, data_dir)
    return losses.missed_by_polls(scan_audit_trail(source), source.read("polled_rows"))


def text_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily join quality between events and SQL text: missing matches, fan-out and orphans."""
    source = Folder(spark, data_dir)
    return losses.text_match_report(scan_audit_trail(source), scan_base_store(source))


def text_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often replication truncates or rewrites SQL text, by action."""
    return losses.text_cleaning_report(scan_base_store(Folder(spark, data_dir)))


def check_layout_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trail columns exceed the length limits of the MySQL replica schema."""
    return profiling.check_layout_fit(scan_audit_trail(Folder(spark, data_dir)))


def poll_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect polled columns that appear, disappear or are missing from the source's data dictionary."""
    source = Folder(spark, data_dir)
    return profiling.poll_schema_drift(
        source.read("polled_rows"), source.read("column_dictionary")
    )


def profile_wide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which of the wide trail's 105 columns each audit component populates."""
    return profiling.profile_columns(Folder(spark, data_dir).read("wide_trail"))


def clock_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock changes and clock skew, which make ordering by local time unsafe."""
    return profiling.clock_offset_report(scan_audit_trail(Folder(spark, data_dir)))
