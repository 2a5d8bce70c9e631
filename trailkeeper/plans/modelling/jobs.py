"""Jobs that build a sketch or model, persist it, and compute results from the saved copy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper.functions.times import time_literal
from trailkeeper.functions.values import is_failure
from trailkeeper.layouts import EVENT_KEY
from trailkeeper.models import clusters, failures, forecast, rarity, sketches, templates
from trailkeeper.sources.files import (
    Folder,
    scan_base_store,
    scan_legacy_trail,
    scan_audit_trail,
)
from trailkeeper.sources.table import Table
from trailkeeper.workspace import stage


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions, users and hosts per day and overall from stored daily sketches."""
    sketches_df = sketches.daily_sketches(scan_audit_trail(Folder(spark, data_dir)))
    return sketches.estimate_distinct_counts(
        Table.scratch(spark, "daily-sketches").replace(sketches_df)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length quantiles for each client program."""
    return sketches.session_quantiles(scan_audit_trail(Folder(spark, data_dir)))


def approx_frequent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent statements in the audit trail, with approximate counts."""
    return sketches.frequent_statements(scan_base_store(Folder(spark, data_dir)))


def approx_stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the trail's sessions against a saved Bloom filter of the replica's sessions."""
    source = Folder(spark, data_dir)
    bloom_filter_df = Table.scratch(spark, "session-filter").replace(
        sketches.session_filter(source.read("mysql_replica"))
    )
    return sketches.flag_maybe_stored_sessions(
        scan_audit_trail(source), bloom_filter_df
    )


def predict_failed_events(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2025, 10, 22)
) -> DataFrame:
    """Train on events before `split` and predict the failure probability of events at or after it."""
    trail_df = scan_audit_trail(Folder(spark, data_dir)).filter(
        F.isnotnull("return_code")
    )
    is_training_row = F.col("event_timestamp") < time_literal(split)
    model_table = Table.scratch(spark, "failure-model")
    model_table.replace(failures.train_failure_model(trail_df.filter(is_training_row)))
    test_df = trail_df.filter(~is_training_row).select(
        *EVENT_KEY, *failures.FEATURE_COLUMNS, is_failure().alias("failed")
    )
    return failures.score_failures(test_df, model_table.read())


def score_session_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session by the rarity of its action sequence."""
    return rarity.score_session_rarity(scan_audit_trail(Folder(spark, data_dir)))


def detect_unusual_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank account-days by their deviation from the account's history and from its peers."""
    source = Folder(spark, data_dir)
    return rarity.detect_unusual_account_days(
        scan_audit_trail(source), scan_legacy_trail(source)
    )


def cluster_accounts_by_actions(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster accounts by action distribution and report each account's distance from its centroid."""
    clustering = clusters.cluster_accounts(
        scan_audit_trail(Folder(spark, data_dir)), num_clusters
    )
    Table.scratch(spark, "mean-profiles").replace(clustering.means)
    return clustering.accounts


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 10, 24)
) -> DataFrame:
    """Return forecast and actual hourly audit volume for the week beginning at `start`."""
    return forecast.forecast_hourly_volume(
        scan_audit_trail(Folder(spark, data_dir)), start
    )


def mine_statement_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each audited statement to a learned template, flagging it if the template was not yet known."""
    statements_df = stage(
        templates.normalise_statements(scan_base_store(Folder(spark, data_dir)))
    )
    templates_df = Table.scratch(spark, "templates").replace(
        templates.learn_templates(statements_df)
    )
    return templates.match_templates(statements_df, templates_df)
