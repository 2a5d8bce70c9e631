"""Null-safe joins, skew joins and pruning for joins between small batches and large tables."""

from collections.abc import Sequence
from copy import copy
from datetime import datetime, timedelta
from functools import cached_property
from itertools import pairwise
from math import inf

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from trailkeeper.functions.times import (
    end_of_millisecond,
    floor_time,
    start_of_millisecond,
)
from trailkeeper.functions.values import bloom_position
from trailkeeper.operators.ordering import Order, first_row_per_key, time_key_first
from trailkeeper.workspace import (
    estimate_size_bytes,
    is_broadcastable,
    create_small_dataframe,
    stage,
)

# Maximum number of keys (one short value each) to broadcast, and the table bytes needed to justify each key.
BROADCAST_KEYS = 2_000_000
_MIN_BYTES_PER_KEY = 200

# Larger key sets are broadcast as a Bloom filter with this many keys per word.
_KEYS_PER_FILTER_WORD = 8

# Row count at which a key is hot, and the maximum number of hot keys to broadcast; more are joined as a table.
HOT_KEY_ROWS = 50_000
BROADCAST_HOT_KEYS = 10_000

# Maximum number of time ranges pushed down to a scan. Beyond that, the closest ranges are merged.
_TIME_RANGES = 32

# Without this setting, Spark reshuffles inputs that are co-partitioned on only one of the join keys.
BUCKETED_JOIN_CONF = ("spark.sql.requireAllClusterKeysForCoPartition", "false")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`, which appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in time_key_first(keys)}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def anti_join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose `keys` do not occur in `other`, which is deduplicated before the shuffle."""
    return join_null_safe(rows, other.select(*keys).distinct(), keys, "left_anti")


def semi_join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose `keys` occur in `other`."""
    return join_null_safe(rows, other.select(*keys).distinct(), keys, "left_semi")


def compare_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `left_rows` and `right_rows` for every key in either table, without the fan-out of an outer join."""
    combined = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    is_left = F.col("_left")
    return combined.groupBy(*keys).agg(
        F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")
    )


def first_row_per_missing_key(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Return the first row for each key not in `existing`. Key comparison is null-safe.

    Existing keys rank ahead of all incoming rows, so one shuffle handles both the anti join and deduplication.
    """
    existing_keys = existing.select(*keys, F.lit(True).alias("_stored"))
    ranked = first_row_per_key(
        rows.unionByName(existing_keys, True),
        keys,
        [F.desc_nulls_last("_stored"), *order],
    )
    return ranked.filter(F.col("_stored").isNull()).drop("_stored")


def first_row_per_counted_key(
    rows: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    order: Order,
    joined_on: Sequence[str],
) -> DataFrame:
    """Return the first row for each key in `key_counts`. Key comparison is null-safe.

    `key_counts` must hold each key once, with its `count` in `rows`. If it is too large to broadcast, each key
    is ranked as a marker ahead of its rows, and the row after the marker is kept. One shuffle then filters,
    deduplicates and partitions for a downstream join on `joined_on`, provided that is a subset of `keys`.
    """

    def get_first_rows(target_keys: DataFrame) -> DataFrame:
        return first_row_per_key(
            join_null_safe(rows, target_keys.select(*keys), keys, "left_semi"),
            keys,
            order,
        )

    if is_broadcastable(key_counts) or not set(joined_on) <= set(keys):
        return get_first_rows(key_counts)
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") >= HOT_KEY_ROWS).select(*keys)
    )
    candidates = join_null_safe(rows, hot_keys, keys, "left_anti").unionByName(
        get_first_rows(hot_keys)
    )
    with_markers = candidates.unionByName(
        key_counts.select(*keys, F.lit(True).alias("_wanted")), True
    )
    window = Window.partitionBy(*time_key_first(keys)).orderBy(
        F.desc_nulls_last("_wanted"), *order
    )
    ranked = with_markers.repartition(*time_key_first(joined_on)).withColumn(
        "_first", F.lag("_wanted").over(window)
    )
    return ranked.filter("_first").drop("_wanted", "_first")


def split_by_bloom_filter(
    rows: DataFrame, digest: Column, digests: DataFrame, among: Column | bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into those whose `digest` may be in the single-column `digests` and the rest.

    Only rows that satisfy `among` can be candidates. All such rows are candidates if `rows` is broadcastable or
    there are too many digests for a Bloom filter. Neither `among` nor any digest may be null.
    """
    among = F.lit(among)
    if is_broadcastable(rows):
        return rows.filter(among), rows.filter(~among)
    digests = stage(digests.toDF("_digest"))
    if (num_words := digests.count() // _KEYS_PER_FILTER_WORD + 1) > BROADCAST_KEYS:
        return rows.filter(among), rows.filter(~among)
    bloom_filter, may_match = _build_bloom_filter(digests, F.col("_digest"), num_words)
    hashed = rows.withColumn("_digest", digest)
    return tuple(
        hashed.join(bloom_filter, among & may_match, how).drop("_digest")
        for how in ("left_semi", "left_anti")
    )


def _build_bloom_filter(
    rows: DataFrame, key: Column, num_words: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the `key` values in `rows` and the join condition that tests membership."""
    word_index, bitmask = bloom_position(key, num_words)
    bloom_filter = F.broadcast(
        rows.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    return bloom_filter, (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )


def left_join_spread(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bucket: Column | None = None
) -> DataFrame:
    """Left join with salting for hot keys on either side, including null keys, and add a `_matched` flag.

    Adaptive execution cannot split the right side of a left join, and misses skew from duplicate rows because
    they compress so well. Instead, each side salts its hot-key rows and replicates them for every salt value
    of the other side. Salts are deterministic, so downstream filters are still pushed down to the scans.
    The remaining keys are joined by `left_join_flagged`, using `bucket`.
    """
    keys = time_key_first(keys)
    hot_keys = _find_hot_keys(left, right, keys)
    if hot_keys is None:
        return left_join_flagged(left, right, keys, bucket)

    right, salt_columns = right.dropna(subset=keys), ["_left_share", "_right_share"]
    unsalted_join = left_join_flagged(
        *(join_null_safe(side, hot_keys, keys, "left_anti") for side in (left, right)),
        keys,
        bucket,
    )
    salted_right = _salt_hot_keys(right, hot_keys, keys, "_right", "_left").drop(
        "_left_shares", "_right_shares"
    )
    salted_join = (
        left_join_flagged(
            _salt_hot_keys(left, hot_keys, keys, "_left", "_right"),
            salted_right,
            [*keys, *salt_columns],
        )
        # A key that is hot on the right has matches, so an empty salt bucket must not yield an unmatched row.
        .filter("_matched OR _right_shares = 1")
        .withColumn("_left_copies", F.explode(F.expr("sequence(1, _left_copies)")))
        .withColumn(
            "_right_copies", F.explode(F.expr("sequence(1, nvl(_right_copies, 1))"))
        )
    )
    return unsalted_join.union(salted_join.select(unsalted_join.columns))


def left_join_flagged(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bucket: Column | None = None
) -> DataFrame:
    """Left join on `keys` and add a `_matched` flag.

    If given, `bucket` must be a non-null expression of the keys; rows in the same bucket end up in one partition.
    With `BUCKETED_JOIN_CONF` set on the session, that repartition is the join's only shuffle.
    """
    if bucket is not None:
        left, right = (
            side.withColumn("_bucket", bucket).repartition("_bucket")
            for side in (left, right)
        )
        return left_join_flagged(left, right, [*keys, "_bucket"]).drop("_bucket")
    joined = left.join(
        right.withColumn("_matched", F.lit(True)), time_key_first(keys), "left"
    )
    return joined.withColumn("_matched", F.isnotnull("_matched"))


def _salt_hot_keys(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Salt the hot-key rows and replicate them for every salt value of the other side.

    Duplicate rows would all hash to one salt, so they are counted first and split into chunks with a `copies` count.
    """
    num_chunks_expr = (
        f"greatest(least(_count, {side}_shares), ceil(_count / {HOT_KEY_ROWS}))"
    )
    salted = (
        join_null_safe(rows, hot_keys, keys, "inner")
        .groupBy(*rows.columns, "_left_shares", "_right_shares")
        .agg(F.count("*").alias("_count"))
        .withColumn("_bundle", F.explode(F.expr(f"sequence(0, {num_chunks_expr} - 1)")))
        .withColumn(
            f"{side}_copies", F.expr(f"(_count + _bundle) DIV {num_chunks_expr}")
        )
        .withColumn(
            f"{side}_share",
            F.pmod(F.hash(*rows.columns) + F.col("_bundle"), f"{side}_shares").cast(
                "int"
            ),
        )
        .withColumn(
            f"{other_side}_share",
            F.explode(F.expr(f"sequence(0, {other_side}_shares - 1)")),
        )
    )
    # An explicit partition count stops Spark from coalescing salted partitions that look small.
    return salted.drop("_count", "_bundle").repartition(
        _get_shuffle_partitions(rows), *keys, "_left_share", "_right_share"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Detect hot keys by sampling and return them with each side's salt count, or None if there are none."""
    samples_per_salt = 20
    sides = left.select(*keys), right.select(*keys).dropna()
    sample_counts = compare_key_counts(
        *(side.sample(samples_per_salt / HOT_KEY_ROWS, seed=0) for side in sides), keys
    )
    num_salts_expr = f"int(least(greatest(ceil({{0}}_rows / {samples_per_salt}), 1), {_get_shuffle_partitions(left)})) AS _{{0}}_shares"
    is_hot = F.greatest("left_rows", "right_rows") > samples_per_salt
    hot_keys = sample_counts.filter(is_hot).selectExpr(
        *keys, num_salts_expr.format("left"), num_salts_expr.format("right")
    )
    collected = hot_keys.take(BROADCAST_HOT_KEYS + 1)
    if len(collected) > BROADCAST_HOT_KEYS:
        return stage(hot_keys)
    return (
        F.broadcast(
            create_small_dataframe(left.sparkSession, collected, hot_keys.schema)
        )
        if collected
        else None
    )


class Reach:
    """Prune a large table to a batch's time ranges and keys, so that joining them does not shuffle the whole table.

    Each filter keeps a superset of the rows that can match. Broadcastable tables are not pruned.
    """

    def __init__(self, batch: DataFrame):
        self._batch = batch

    def over(self, rows: DataFrame) -> "Reach":
        """Return a copy for `rows` (the batch's events, possibly duplicated), reusing cached time statistics."""
        clone = copy(self)
        clone._batch = rows
        return clone

    def in_time(self, rows: DataFrame, with_null_times: bool = False) -> DataFrame:
        """Filter `rows` to the batch's time ranges, widened to whole milliseconds, using predicate pushdown."""
        predicates = ["event_timestamp IS NOT NULL"]
        if not is_broadcastable(rows):
            template = (
                "event_timestamp BETWEEN TIMESTAMP_NTZ '{}' AND TIMESTAMP_NTZ '{}'"
            )
            predicates = [
                template.format(start_of_millisecond(start), end_of_millisecond(end))
                for start, end in self._stretches()
            ]
        return rows.filter(
            " OR ".join(
                [*predicates, "event_timestamp IS NULL" if with_null_times else "false"]
            )
        )

    def by_key(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return rows whose `key` may be in the batch, or all rows if its keys are too costly to broadcast."""
        if is_broadcastable(rows):
            return rows
        batch_size = sum(hour.size for hour in self._hours)
        broadcast_limit = min(
            BROADCAST_KEYS, (estimate_size_bytes(rows) or inf) / _MIN_BYTES_PER_KEY
        )
        if batch_size <= broadcast_limit:
            keys = F.broadcast(self._batch.select(key.alias("_wanted")).distinct())
            return rows.join(keys, key == F.col("_wanted"), "left_semi")
        if (num_words := batch_size // _KEYS_PER_FILTER_WORD + 1) > broadcast_limit:
            return rows
        return rows.join(*_build_bloom_filter(self._batch, key, num_words), "left_semi")

    def at_times(self, rows: DataFrame) -> DataFrame:
        """Return rows whose exact timestamp may occur in the batch."""
        return self.by_key(self.in_time(rows), F.col("event_timestamp"))

    def _stretches(self) -> list[tuple[datetime, datetime]]:
        """Return the min and max timestamp of each run of non-empty hours. An isolated late row gets its own range."""
        hours = sorted((hour.first, hour.last) for hour in self._hours if hour.first)
        gaps = [
            (current[0] - previous[1], index)
            for index, (previous, current) in enumerate(pairwise(hours), start=1)
        ]
        splits = sorted(
            index
            for gap, index in sorted(gaps)[1 - _TIME_RANGES :]
            if gap > timedelta(hours=1)
        )
        return [
            (hours[start][0], hours[end - 1][1])
            for start, end in pairwise([0, *splits, len(hours)])
            if hours
        ]

    @cached_property
    def _hours(self) -> list[Row]:
        """The row count and min and max timestamp for each calendar hour in the batch."""
        timestamp = F.col("event_timestamp")
        by_hour = self._batch.groupBy(floor_time(timestamp, timedelta(hours=1)))
        return by_hour.agg(
            F.count("*").alias("size"),
            F.min(timestamp).alias("first"),
            F.max(timestamp).alias("last"),
        ).collect()
