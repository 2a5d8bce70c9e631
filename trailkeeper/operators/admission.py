"""Deduplication and watermark filters that select which rows of a ranked batch to load into a replica."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.times import end_of_millisecond, time_literal, to_millis
from trailkeeper.operators.joins import left_join_flagged, left_join_spread
from trailkeeper.operators.ordering import first_row_per_key
from trailkeeper.workspace import is_broadcastable, join_side

GateMode = Literal["batch", "row"]


def session_key() -> Column:
    """Return the session ID as a decimal string, matching how the key-checked replica stores and compares it."""
    return F.col("sessionid").cast("string")


def millisecond_key() -> Column:
    """Return the event timestamp at millisecond precision, as a key that ignores the session."""
    return to_millis("event_timestamp")


def deduplicate_by_key(
    batch: DataFrame, key: Column, unless_in: DataFrame | None = None
) -> DataFrame:
    """Keep the row with the lowest `rn` for each key, excluding keys already present in `unless_in`.

    Null keys never compare equal, so all null-key rows are kept. They bypass the shuffle to avoid skew.
    """
    return deduplicate_keyed_rows(
        batch.filter(key.isNotNull()), key, unless_in
    ).unionByName(batch.filter(key.isNull()))


def deduplicate_keyed_rows(
    batch: DataFrame, key: Column, unless_in: DataFrame | None = None
) -> DataFrame:
    """Deduplicate like `deduplicate_by_key`, assuming that no key is null."""
    deduplicated = first_row_per_key(batch.withColumn("_key", key), ["_key"], ["rn"])
    if unless_in is not None:
        deduplicated = deduplicated.join(
            unless_in.select(key.alias("_key")).distinct(), "_key", "left_anti"
        )
    return deduplicated.drop("_key")


def anti_join(batch: DataFrame, replica: DataFrame, key: Column) -> DataFrame:
    """Return rows whose `key` is null or absent from the replica. Handles skew from pooled sessions and null keys."""
    existing_keys = join_side(replica.select(key.alias("_key")).distinct())
    keyed_batch = batch.withColumn("_key", key)
    join_fn = left_join_flagged if is_broadcastable(existing_keys) else left_join_spread
    return (
        join_fn(keyed_batch, existing_keys, ["_key"])
        .filter("NOT _matched")
        .select(batch.columns)
    )


def anti_join_session(batch: DataFrame, replica: DataFrame) -> DataFrame:
    """Return rows whose session is not in the replica."""
    return anti_join(batch, replica, session_key())


def anti_join_timestamp(batch: DataFrame, replica: DataFrame) -> DataFrame:
    """Return rows whose timestamp, at millisecond precision, is not in the replica."""
    return anti_join(batch, replica, millisecond_key())


def anti_join_uuid(batch: DataFrame, replica: DataFrame) -> DataFrame:
    """Return rows whose UUID is not in the replica. Rows read directly from the source have no UUID and are kept."""
    return (
        anti_join(batch, replica, F.col("uuid")) if "uuid" in batch.columns else batch
    )


def high_water_mark(replica: DataFrame) -> datetime | None:
    """Return the latest event timestamp in the replica, or None if there is none."""
    [[watermark]] = replica.agg(F.max("event_timestamp")).collect()
    return watermark


def filter_after_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Keep rows after `watermark` at millisecond precision, or all timestamped rows if there is no watermark."""
    time = F.col("event_timestamp")
    return df.filter(
        time.isNotNull()
        if watermark is None
        else time > time_literal(end_of_millisecond(watermark))
    )


def passes_gate(batch_start: datetime | None, watermark: datetime | None) -> bool:
    """Return whether a batch starting at `batch_start` falls entirely after `watermark`, if one is set."""
    return batch_start is not None and (
        watermark is None or batch_start > end_of_millisecond(watermark)
    )


def gate_batch(
    batch: DataFrame,
    replica: DataFrame,
    mode: GateMode = "batch",
    bootstrap: bool = False,
) -> DataFrame:
    """Filter a batch against the replica's high-water mark.

    Mode `batch` keeps all rows if the last row by `rn` is newer than the watermark, and none otherwise. Mode
    `row` keeps each newer row. If the replica has no watermark, no rows are kept unless `bootstrap` is set.
    """
    if mode not in ("batch", "row"):
        raise ValueError(f"the gate's mode is 'batch' or 'row', got {mode!r}")
    watermark = high_water_mark(replica)
    if watermark is None and not bootstrap:
        return batch.limit(0)
    if mode == "row":
        return filter_after_watermark(batch, watermark)
    [[batch_start]] = batch.agg(F.max_by("event_timestamp", "rn")).collect()
    return batch if passes_gate(batch_start, watermark) else batch.limit(0)
