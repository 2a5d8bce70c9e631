"""Merge the legacy audit trail with the unified trail that replaced it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.operators.joins import Reach, anti_join_on_keys

# Maps legacy column names to their unified trail equivalents.
LEGACY_COLUMN_MAPPING = {
    "username": "dbusername",
    "extended_timestamp": "event_timestamp",
    "entryid": "entry_id",
}

# Event columns recorded by both trails.
SHARED_COLUMNS = (
    "event_timestamp",
    "dbusername",
    "userhost",
    "action_name",
    "entry_id",
)


def get_legacy_only_events(trail: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return legacy events missing from the unified trail, using the unified column names.

    Events with null timestamps are always kept. The trails overlap only briefly, so the scan skips most of
    the unified trail.
    """
    legacy_events = legacy.withColumnsRenamed(LEGACY_COLUMN_MAPPING).select(
        *SHARED_COLUMNS, "obj_name", "priv_used"
    )
    return anti_join_on_keys(
        legacy_events, Reach(legacy_events).in_time(trail), SHARED_COLUMNS
    )


def merge_legacy_history(trail: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union the unified trail with the legacy-only events, setting `origin` to `unified` or `legacy`."""
    unified = trail.select(
        F.lit("unified").alias("origin"), *SHARED_COLUMNS, "sessionid", "return_code"
    )
    legacy_only = get_legacy_only_events(trail, legacy).withColumn(
        "origin", F.lit("legacy")
    )
    return unified.unionByName(legacy_only, allowMissingColumns=True)
