"""Reporting jobs for audit trail analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailkeeper.reports import activity, context, objects, security, statements
from trailkeeper.sources.files import (
    Folder,
    scan_base_store,
    scan_legacy_trail,
    scan_audit_trail,
)

WATCHED_TERMS = ("payroll.", "drop table", "unlock", "9999")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per database session."""
    return activity.session_summary(scan_audit_trail(Folder(spark, data_dir)))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction's writes and outcome."""
    return activity.transaction_summary(scan_audit_trail(Folder(spark, data_dir)))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent sessions by instance and hour."""
    return activity.concurrent_sessions(scan_audit_trail(Folder(spark, data_dir)))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, failures and sessions by day, user and action, with subtotals."""
    return activity.activity_rollup(scan_audit_trail(Folder(spark, data_dir)))


def policy_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events captured by each audit policy, by action."""
    return activity.policy_hits(Folder(spark, data_dir).read("wide_trail"))


def failed_logon_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of failed logons per account and flag those followed by a successful logon."""
    return security.failed_logon_bursts(scan_audit_trail(Folder(spark, data_dir)))


def refusals_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logons by host and day, flagging hosts that tried several accounts."""
    return security.refusals_by_machine(scan_audit_trail(Folder(spark, data_dir)))


def dormant_account_wakeups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that became active again after at least two weeks of inactivity."""
    source = Folder(spark, data_dir)
    return security.dormant_account_wakeups(
        scan_audit_trail(source), scan_legacy_trail(source)
    )


def short_lived_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find role grants that were revoked within a day."""
    return security.short_lived_grants(Folder(spark, data_dir).read("wide_trail"))


def account_lock_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's lock periods and the logon attempts made during them."""
    source = Folder(spark, data_dir)
    return security.account_lock_periods(
        source.read("wide_trail"), scan_audit_trail(source)
    )


def first_seen_user_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account-host pairs that appear in neither the replica nor the legacy trail."""
    source = Folder(spark, data_dir)
    return security.first_seen_user_hosts(
        scan_audit_trail(source), source.read("pg_replica"), scan_legacy_trail(source)
    )


def effective_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and inherited roles of each account or role."""
    return security.effective_roles(Folder(spark, data_dir).read("wide_trail"))


def linked_accounts_and_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts and hosts, which bound the blast radius of a compromise."""
    return security.find_account_host_components(
        scan_audit_trail(Folder(spark, data_dir))
    )


def search_sql_text(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = WATCHED_TERMS
) -> DataFrame:
    """Find audited statements that contain any of `terms` as a substring."""
    return statements.search_sql_text(scan_base_store(Folder(spark, data_dir)), terms)


def statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group audited statements by pattern, ignoring literal values."""
    return statements.summarize_statement_patterns(
        scan_base_store(Folder(spark, data_dir))
    )


def extract_statement_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables and columns that each audited statement reads or writes."""
    source = Folder(spark, data_dir)
    return objects.extract_statement_objects(
        scan_base_store(source), source.read("column_dictionary")
    )


def events_around_requests(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the session's events just before and after each requested timestamp, with their SQL text."""
    source = Folder(spark, data_dir)
    return context.events_around_requests(
        source.read("lookup_requests"),
        scan_audit_trail(source),
        scan_base_store(source),
        count,
    )


def unpack_bind_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the bind values in the wide trail into one row per value."""
    return context.unpack_bind_values(Folder(spark, data_dir).read("wide_trail"))
