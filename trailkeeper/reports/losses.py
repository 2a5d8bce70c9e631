"""Reports on data dropped, missed or modified during replication."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.functions.text import (
    NUL,
    STORED_TEXT_LENGTH,
    strip_after_keyword,
    text_prefix,
)
from trailkeeper.functions.times import (
    epoch_micros,
    event_day,
    to_micros,
    parse_timestamp_exact,
    time_bucket_start,
)
from trailkeeper.functions.values import parse_integer
from trailkeeper.layouts import EVENT_KEY, SQL_TEXT_JOIN_KEY
from trailkeeper.operators.admission import millisecond_key
from trailkeeper.operators.joins import compare_key_counts
from trailkeeper.operators.paging import PAGE_SIZE
from trailkeeper.sources.polls import select_well_formed_fields


def admission_loss_report(trail: DataFrame) -> DataFrame:
    """Count input, kept and lost rows per key-based policy and day, assuming an empty replica."""
    session_counts = trail.groupBy("sessionid", event_day().alias("event_day")).count()
    is_last_day = (
        F.row_number().over(
            Window.partitionBy("sessionid").orderBy(F.desc_nulls_first("event_day"))
        )
        == 1
    )
    kept_by_session = F.when(F.isnull("sessionid"), F.col("count")).otherwise(
        is_last_day.cast("int")
    )

    millisecond_counts = trail.groupBy(
        millisecond_key().alias("event_timestamp")
    ).count()
    kept_by_timestamp = F.when(F.isnull("event_timestamp"), F.col("count")).otherwise(1)

    event_counts = trail.groupBy(*EVENT_KEY).count()
    return (
        _aggregate_losses(
            "session", session_counts, F.col("event_day"), kept_by_session
        )
        .union(
            _aggregate_losses(
                "timestamp", millisecond_counts, event_day(), kept_by_timestamp
            )
        )
        .union(_aggregate_losses("event_key", event_counts, event_day(), F.lit(1)))
    )


def _aggregate_losses(
    policy: str, key_counts: DataFrame, day: Column, kept_count: Column
) -> DataFrame:
    return (
        key_counts.select(
            F.lit(policy).alias("policy"),
            day.alias("event_day"),
            "count",
            kept_count.alias("kept"),
        )
        .groupBy("policy", "event_day")
        .agg(F.sum("count").alias("offered"), F.sum("kept").alias("kept"))
        .withColumn("lost", F.col("offered") - F.col("kept"))
    )


def poll_overflow(
    trail: DataFrame,
    interval_seconds: Sequence[int] = (10, 300),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Count the events that fetching `page_size` rows per poll would miss, per polling interval and UTC day."""
    bucket_width = timedelta(seconds=gcd(*interval_seconds, 86_400))
    buckets = trail.groupBy(
        time_bucket_start("event_timestamp_utc", bucket_width).alias("slot")
    )
    second_of_day = (
        F.pmod(epoch_micros("slot"), F.lit(to_micros(timedelta(days=1)))) / 1e6
    )
    poll_index = F.floor(second_of_day / F.col("interval_seconds"))
    events = F.col("events")
    return (
        buckets.count()
        .withColumn("interval_seconds", F.explode(F.lit(sorted(set(interval_seconds)))))
        .groupBy("interval_seconds", event_day("slot").alias("utc_day"), poll_index)
        .agg(F.sum("count").alias("events"))
        .groupBy("interval_seconds", "utc_day")
        .agg(
            F.sum(events).alias("event_count"),
            F.max(events).alias("peak_events"),
            F.count_if(events > page_size).alias("overflowing_windows"),
            F.sum(F.greatest(events - page_size, F.lit(0))).alias("missed_events"),
        )
    )


def missed_by_polls(trail: DataFrame, polls: DataFrame) -> DataFrame:
    """Report source events, events never polled and the maximum latency to first delivery, per day.

    Covers every day with events between the first and last poll, including polling outages, plus
    any other day with at least one polled event.
    """
    first_day, last_day = (
        polls.select(event_day(agg_func("polled_at"))).scalar()
        for agg_func in (F.min, F.max)
    )
    polled_events = select_well_formed_fields(polls, EVENT_KEY).select(
        parse_integer(F.col("sessionid")).alias("sessionid"),
        parse_integer(F.col("entry_id")).alias("entry_id"),
        parse_timestamp_exact(F.col("event_timestamp")).alias("event_timestamp"),
        "polled_at",
    )
    latency_micros = epoch_micros(F.min("polled_at")) - epoch_micros(
        F.min("event_timestamp_utc")
    )
    return (
        trail.select(*EVENT_KEY, "event_timestamp_utc", F.lit(True).alias("in_source"))
        .unionByName(polled_events, allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(
            F.max("in_source").alias("in_source"),
            F.count("polled_at").alias("deliveries"),
            latency_micros.alias("wait"),
        )
        .filter("in_source")
        .groupBy(event_day().alias("event_day"))
        .agg(
            F.count("*").alias("source_events"),
            F.count_if(F.col("deliveries") == 0).alias("missed_events"),
            F.sum("deliveries").alias("deliveries"),
            F.max("wait").alias("longest_wait_micros"),
        )
        .filter(
            F.col("event_day").between(first_day, last_day) | (F.col("deliveries") > 0)
        )
    )


def text_match_report(trail: DataFrame, base: DataFrame) -> DataFrame:
    """Report daily counts of events with zero, one or multiple SQL text matches, joined rows and orphan texts."""
    event_count = F.col("left_rows")
    text_count = F.col("right_rows")
    match_count = F.when(
        F.isnotnull("sessionid") & F.isnotnull("event_timestamp") & (event_count > 0),
        text_count,
    ).otherwise(0)

    def sum_if(row_count: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        compare_key_counts(trail, base, SQL_TEXT_JOIN_KEY)
        .groupBy(event_day().alias("event_day"))
        .agg(
            sum_if(event_count, match_count == 0).alias("unmatched"),
            sum_if(event_count, match_count == 1).alias("matched_once"),
            sum_if(event_count, match_count > 1).alias("matched_many"),
            F.sum(event_count * F.greatest(match_count, F.lit(1))).alias("joined_rows"),
            sum_if(text_count, match_count == 0).alias("orphan_texts"),
        )
    )


def text_cleaning_report(base: DataFrame) -> DataFrame:
    """Count SQL statements that are missing, truncated or modified during replication, per action."""
    truncated_text = text_prefix("sql_text")
    text_metrics = base.select(
        "action_name",
        F.coalesce(F.length("sql_text"), F.lit(0)).alias("length"),
        truncated_text.contains(NUL).alias("has_nul"),
        F.when(
            truncated_text.contains("UNLOCK"),
            F.length(truncated_text) - F.length(strip_after_keyword(truncated_text)),
        )
        .otherwise(0)
        .alias("deleted"),
    )
    return text_metrics.groupBy("action_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("length") == 0).alias("without_text"),
        F.count_if(F.col("length") > STORED_TEXT_LENGTH).alias("cut_rows"),
        F.count_if("has_nul").alias("nul_rows"),
        F.count_if(F.col("deleted") > 0).alias("unlock_rows"),
        F.sum("deleted").alias("deleted_chars"),
    )
