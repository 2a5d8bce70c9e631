"""Skew-resistant lag and running aggregates that avoid processing a whole key in one task.

A window partitioned by session puts a pooled session, which can be a third of the trail, on one
core. These operators also partition by `chunk`, an expression that must be non-decreasing in the
sort order, and exchange only one or two rows per chunk across chunk boundaries.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.functions.times import floor_time
from trailkeeper.operators.ordering import Order

# A month has about 4,500 chunks of this length.
TIME_CHUNK = timedelta(minutes=10)

# An aggregate that can merge its own partial results (`F.sum`, `F.min`, `F.max`), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def time_chunk(time_col: str) -> Column:
    """Return the default chunk expression for rows ordered by `time_col`."""
    return floor_time(time_col, TIME_CHUNK)


def with_lag_columns(
    df: DataFrame, keys: Sequence[str], order: Order, chunk: Column, **columns: str
) -> DataFrame:
    """For each `name=column`, add the column's previous value within the key, or null for the first row."""
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    lagged_df = df.withColumn("_chunk", chunk).select(
        "*",
        F.lag(F.lit(False), 1, True).over(chunk_window).alias("_first"),
        F.lead(F.lit(False), 1, True).over(chunk_window).alias("_last"),
        *(
            F.lag(column).over(chunk_window).alias(name)
            for name, column in columns.items()
        ),
    )
    # Put each chunk's first and last rows in one partition per key; other rows stay partitioned by chunk.
    boundary_window = Window.partitionBy(
        *keys, F.expr("IF(_first OR _last, NULL, _chunk)")
    ).orderBy(*order)
    lag_exprs = {
        name: F.when(F.col("_first"), F.lag(column).over(boundary_window)).otherwise(
            F.col(name)
        )
        for name, column in columns.items()
    }
    return lagged_df.withColumns(lag_exprs).drop("_chunk", "_first", "_last")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    chunk: Column,
    **aggregates: RunningAggregate
) -> DataFrame:
    """For each `name=(agg_func, value)`, add the aggregate over the key's preceding rows, or null if none.

    A temporary prefix row at the start of each chunk holds the aggregates of all preceding chunks.
    """
    chunked_df = df.withColumns(
        {"_chunk": chunk} | {name: value for name, (_, value) in aggregates.items()}
    )

    def build_running_exprs(
        partition_cols: Sequence[str], order_by: Order
    ) -> dict[str, Column]:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(preceding_window)
            for name, (agg_func, _) in aggregates.items()
        }

    prefix_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(build_running_exprs(keys, ["_chunk"]))
        .dropna("all", subset=list(aggregates))
        .withColumn("_carried", F.lit(True))
    )
    return (
        chunked_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumns(
            build_running_exprs(
                [*keys, "_chunk"], [F.desc_nulls_last("_carried"), *order]
            )
        )
        .filter(F.col("_carried").isNull())
        .drop("_chunk", "_carried")
    )
