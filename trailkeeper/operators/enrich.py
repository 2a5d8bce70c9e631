"""Enrich audit events with their SQL text."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.text import text_prefix
from trailkeeper.functions.times import time_literal
from trailkeeper.layouts import SQL_TEXT_JOIN_KEY
from trailkeeper.operators.joins import left_join_flagged, left_join_spread
from trailkeeper.operators.ordering import rank_newest_first, time_key_first
from trailkeeper.workspace import is_broadcastable


def attach_sql_text(
    trail: DataFrame,
    base: DataFrame,
    flag_matches: bool = False,
    bucket: Column | None = None,
) -> DataFrame:
    """Left join `sql_text` from the base store on session and exact timestamp.

    Unmatched events get null text, and events with several matches appear once per match. With `flag_matches`,
    a `matched` column distinguishes a missing base row from one with null text. The text is truncated before
    the shuffle, and the timestamp in the join key prevents skew from pooled sessions. Pass `bucket` to
    co-locate rows for a downstream write; see `left_join_flagged`.
    """
    # An unbucketed broadcast join has no shuffle, so it needs no skew handling.
    join_fn = (
        left_join_flagged
        if bucket is None and is_broadcastable(base)
        else left_join_spread
    )
    joined = join_fn(trail, select_sql_text(base), SQL_TEXT_JOIN_KEY, bucket)
    added_columns = (
        ["sql_text", "_matched AS matched"] if flag_matches else ["sql_text"]
    )
    return joined.selectExpr(*(f"`{name}`" for name in trail.columns), *added_columns)


def min_sql_text_per_key(base: DataFrame) -> DataFrame:
    """Return the minimum truncated `sql_text` per session and timestamp, for joins that must not fan out."""
    return (
        select_sql_text(base)
        .dropna()
        .groupBy(time_key_first(SQL_TEXT_JOIN_KEY))
        .agg(F.min("sql_text").alias("sql_text"))
    )


def select_sql_text(base: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `extra_columns`, the join key and the truncated SQL text from the base store."""
    sql_texts = base.select(
        *extra_columns, *SQL_TEXT_JOIN_KEY, text_prefix("sql_text").alias("sql_text")
    )
    # Spark estimates every string at 20 bytes, so without the hint it would broadcast text far over its threshold.
    return sql_texts if is_broadcastable(base) else sql_texts.hint("merge")


def filter_day(df: DataFrame, day: date | None = None) -> DataFrame:
    """Filter to one day (today by default) using a range predicate that Spark pushes down to the scan."""
    day = day or date.today()
    timestamp = F.col("event_timestamp")
    return df.filter(
        (timestamp >= time_literal(day))
        & (timestamp < time_literal(day + timedelta(days=1)))
    )


def events_of_day(
    trail: DataFrame, base: DataFrame, day: date | None = None
) -> DataFrame:
    """Return one day's events (today's by default) with their SQL text and newest-first rank `rn`."""
    day = day or date.today()
    return rank_newest_first(
        attach_sql_text(filter_day(trail, day), filter_day(base, day))
    )


def build_ranked_batch(
    trail: DataFrame, base: DataFrame, **partition_columns: Column
) -> DataFrame:
    """Enrich and rank all of `trail` as a single page for a replication policy, so `rnum` equals `rn`."""
    return rank_newest_first(
        attach_sql_text(trail, base), **partition_columns
    ).withColumn("rnum", F.col("rn"))
