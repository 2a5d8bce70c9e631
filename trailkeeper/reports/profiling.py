"""Source data profiling: value lengths, column completeness, schema drift and clock offsets."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper import layouts
from trailkeeper.functions.text import ascii_lower
from trailkeeper.functions.times import epoch_micros, event_day, to_micros
from trailkeeper.operators.columns import unpivot_columns, column_names_array
from trailkeeper.operators.lookups import list_columns

# Spark disables vectorisation and codegen for scans of over 100 columns. Narrow scans also run in parallel.
_COLUMNS_PER_SCAN = 15


def check_layout_fit(
    df: DataFrame, max_lengths: Mapping[str, int] = layouts.MYSQL_MAX_LENGTHS
) -> DataFrame:
    """Report the maximum length and the oversized and null row counts of each string column with a declared length."""
    stats_exprs = [f"""struct(
            '{name}' AS column_name,
            {max_lengths[name]} AS declared_length,
            max(length({name})) AS longest,
            count_if(length({name}) > {max_lengths[name]}) AS too_long,
            count_if({name} IS NULL) AS null_rows
        )""" for name, dtype in df.dtypes if dtype == "string" and name in max_lengths]
    return df.selectExpr(f"inline(array({', '.join(stats_exprs)}))")


def profile_columns(records_df: DataFrame, group_col: str = "audit_type") -> DataFrame:
    """Compute non-null, null and exact distinct counts for each column, grouped by `group_col`.

    Most values are null and are filtered out right after the scan; null counts are derived from the group sizes.
    """
    names = records_df.columns
    batches = [
        names[start : start + _COLUMNS_PER_SCAN]
        for start in range(0, len(names), _COLUMNS_PER_SCAN)
    ]
    unpivoted_df = reduce(
        DataFrame.union,
        (unpivot_columns(records_df, [group_col], columns) for columns in batches),
    )
    value_counts_df = (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy(unpivoted_df.columns)
        .agg(F.count("*").alias("filled"))
        .drop("value")
    )
    group_sizes_df = records_df.groupBy(group_col).agg(F.count("*").alias("size"))
    all_columns_df = group_sizes_df.withColumn(
        "column_name", F.explode(column_names_array(names))
    )
    non_null_count = F.coalesce(F.sum("filled"), F.lit(0))
    return (
        value_counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(group_col, "column_name")
        .agg(
            non_null_count.alias("filled_rows"),
            (F.max("size") - non_null_count).alias("null_rows"),
            F.count("filled").alias("distinct_values"),
        )
    )


def poll_schema_drift(
    polls_df: DataFrame, dictionary_df: DataFrame, table: str = layouts.TRAIL_VIEW_NAME
) -> DataFrame:
    """Count the polls with and without each fetched column, and report when it was seen and whether `table` has it."""
    headers_df = polls_df.select("poll_id", "polled_at", "column_names").distinct()
    observed_df = (
        headers_df.withColumn("name", F.explode("column_names"))
        .dropna(subset="name")
        .groupBy(ascii_lower("name").alias("column_name"))
        .agg(
            F.count_distinct("poll_id").alias("polls_with"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
    )
    expected_df = (
        list_columns(dictionary_df, table)
        .select(ascii_lower("column_name").alias("listed"))
        .distinct()
    )
    return observed_df.join(
        expected_df, F.col("column_name") == F.col("listed"), "left"
    ).select(
        "column_name",
        "polls_with",
        (
            polls_df.agg(F.count_distinct("poll_id")).scalar() - F.col("polls_with")
        ).alias("polls_without"),
        "first_seen",
        "last_seen",
        F.isnotnull("listed").alias("in_dictionary"),
    )


def clock_offset_report(trail_df: DataFrame) -> DataFrame:
    """Count events by instance, UTC day and UTC offset in minutes, flagging the most frequent offset of each day."""
    utc_col = "event_timestamp_utc"
    micros_per_minute = F.lit(to_micros(timedelta(minutes=1)))
    offset_micros = epoch_micros("event_timestamp") - epoch_micros(utc_col)
    offset_minutes = F.call_function(
        "div",
        offset_micros - F.pmod(offset_micros, micros_per_minute),
        micros_per_minute,
    )
    frequency_window = Window.partitionBy("instance_id", "utc_day").orderBy(
        F.desc("event_count"), "offset_minutes"
    )
    return (
        trail_df.dropna(subset=["event_timestamp", utc_col])
        .groupBy(
            "instance_id",
            event_day(utc_col).alias("utc_day"),
            offset_minutes.alias("offset_minutes"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.min(utc_col).alias("first_utc"),
            F.max(utc_col).alias("last_utc"),
        )
        .withColumn("is_usual", F.row_number().over(frequency_window) == 1)
    )
