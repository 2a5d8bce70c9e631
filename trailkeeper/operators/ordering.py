"""Deterministic sort orders for audit events, and row numbering that does not require a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.workspace import has_broadcastable_inputs, materialize, stage

Order = Sequence[Column | str]

# Maximum rows to number in a single task after a top-k. Larger limits use a distributed sort.
TOP_K_ROWS = 100_000

_TIE_BREAKERS = ("sessionid", "entry_id", "statement_id")

# `monotonically_increasing_id` stores the row index in its low bits and the partition ID in its high bits.
_POSITION_BITS = 33


def ascending(columns: Sequence[str], first: Sequence[str] = ()) -> list[Column]:
    """Order by the columns in `first` and then by the others, all ascending with nulls last."""
    names = dict.fromkeys([*(name for name in first if name in columns), *columns])
    return [F.asc_nulls_last(name) for name in names]


def newest_first(
    columns: Sequence[str], first: Sequence[str] = _TIE_BREAKERS
) -> list[Column]:
    """Order by timestamp descending, nulls first. The other columns break ties, so only exact duplicates tie."""
    other_columns = [name for name in columns if name != "event_timestamp"]
    return [F.desc_nulls_first("event_timestamp"), *ascending(other_columns, first)]


def time_key_first(keys: Sequence[str]) -> list[str]:
    """Put the timestamp first among join or window keys. Spark sorts fastest when the first key rarely ties."""
    return sorted(keys, key=lambda name: name != "event_timestamp")


def sort_newest_first(events: DataFrame) -> DataFrame:
    """Sort the events in `newest_first` order."""
    return events.orderBy(newest_first(events.columns))


def rank_newest_first(
    events: DataFrame, limit: int | None = None, **partition_columns: Column
) -> DataFrame:
    """Add the row number `rn` in `newest_first` order, keeping only the first `limit` events if given."""
    return number_rows(
        events, newest_first(events.columns), "rn", limit, **partition_columns
    )


def number_rows(
    rows: DataFrame,
    order: Sequence[Column],
    rank_column: str,
    limit: int | None = None,
    **partition_columns: Column,
) -> DataFrame:
    """Number the rows consecutively from 1 in `order` (arbitrary if empty), and keep the first `limit`.

    Rows are range-partitioned, numbered within each partition and offset by the size of the preceding
    partitions. Spark resamples range boundaries for every job, so the sorted rows are materialized. Large
    inputs are staged as Parquet, partitioned by the added `partition_columns`, so that downstream reads can
    use column and partition pruning.
    """
    if limit is not None and limit <= TOP_K_ROWS and order:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        return (
            rows.orderBy(*order)
            .limit(limit)
            .withColumns({rank_column: row_number, **partition_columns})
        )

    if order:
        # Using the input partition ID as the last sort key lets a range boundary split a large run of duplicates.
        rows = (
            rows.withColumn("_origin", F.spark_partition_id())
            .orderBy(*order, "_origin")
            .drop("_origin")
        )
    indexed = rows.withColumns(
        {rank_column: F.monotonically_increasing_id(), **partition_columns}
    )
    indexed = (
        materialize(indexed)
        if has_broadcastable_inputs(indexed)
        else stage(indexed, list(partition_columns))
    )
    partition = F.shiftright(rank_column, _POSITION_BITS).cast("int")
    local_index = F.col(rank_column).bitwiseAND(2**_POSITION_BITS - 1)
    numbered = indexed.withColumn(
        rank_column, _partition_offsets(indexed, partition)[partition] + local_index
    )
    return numbered if limit is None else numbered.filter(F.col(rank_column) <= limit)


def _partition_offsets(rows: DataFrame, partition: Column) -> Column:
    """Return an array of each partition's starting row number. Only one count per partition is collected."""
    row_counts = dict(rows.groupBy(partition).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int, rank_column: str
) -> DataFrame:
    """Return the first `count` rows per key, numbered in `rank_column`. Null is treated as a key value.

    Each input partition is limited to `count` rows per key before the shuffle, so hot keys do not cause skew.
    """

    def limit_per_key(rows: DataFrame, *extra_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*time_key_first(keys), *extra_keys).orderBy(*order)
        )
        return rows.withColumn(rank_column, row_number).filter(
            F.col(rank_column) <= count
        )

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold, Spark does not apply the per-partition limit automatically.
        rows = limit_per_key(
            rows.withColumn("_origin", F.spark_partition_id()), "_origin"
        ).drop("_origin", rank_column)
    return limit_per_key(rows)


def first_row_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key. Null is treated as a key value."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")
