"""Approximate aggregations using compact, mergeable sketches built without shuffling the raw events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.text import text_prefix
from trailkeeper.functions.times import epoch_micros, event_day
from trailkeeper.functions.values import bloom_position
from trailkeeper.operators.admission import session_key

_DISTINCT_COUNT_COLUMNS = {
    "session_count": "sessionid",
    "user_count": "os_username",
    "host_count": "userhost",
}

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# Number of groups at each level of the tree aggregation that merges the per-partition frequent-item sketches.
_MERGE_GROUPS = (4096, 256, 16, 1)

# At this load, a blocked Bloom filter has a false positive rate of about 0.2%.
_KEYS_PER_WORD = 3


def daily_sketches(trail: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of sessions, users and hosts."""
    # Hash the values first because the sketch ignores empty strings.
    hashes = {
        name: F.when(F.isnotnull(column), F.xxhash64(column))
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    return (
        trail.filter(F.isnotnull("event_timestamp"))
        .groupBy(event_day().alias("event_day"))
        .agg(
            *(
                F.hll_sketch_agg(value, _HLL_BITS).alias(name)
                for name, value in hashes.items()
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each day in `sketches`, plus an overall row with a null `event_day`."""
    merged = sketches.agg(
        *(F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS)
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS
    ]
    return sketches.unionByName(merged, allowMissingColumns=True).select(
        "event_day", *estimates
    )


def session_quantiles(trail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return session counts and duration quantiles per client program, with a rank error of at most 1/`accuracy`."""
    time_col = "event_timestamp_utc"
    return (
        trail.dropna(subset=["sessionid", time_col])
        .groupBy("client_program_name", "sessionid")
        .agg(
            (epoch_micros(F.max(time_col)) - epoch_micros(F.min(time_col))).alias(
                "length"
            )
        )
        .groupBy("client_program_name")
        .agg(
            F.count("*").alias("session_count"),
            F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "* EXCEPT (q)",
            "q[0] AS p50_micros",
            "q[1] AS p90_micros",
            "q[2] AS p99_micros",
        )
    )


def frequent_statements(base: DataFrame, max_error: float = 0.001) -> DataFrame:
    """Return the most frequent statements, truncated as in a replica, with their `estimated_count`.

    Counts are accurate to within `max_error`, as a fraction of all statements. Every statement with a relative
    frequency of at least twice `max_error` is returned, and none below `max_error`.
    """
    # The sketch's error is under 3.5 / max_tracked of all rows, which leaves a margin on both sides of the threshold.
    max_tracked = int(10 / max_error)
    top_k = int(1 / max_error)
    sketches = (
        base.filter(F.col("sql_text") != "")
        .select(
            text_prefix("sql_text").alias("text"),
            (F.spark_partition_id() % _MERGE_GROUPS[0]).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(text, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    for num_groups in _MERGE_GROUPS[1:]:
        sketches = sketches.groupBy((F.col("group") % num_groups).alias("group")).agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
    return (
        sketches.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (sql_text, estimated_count)",
            "total",
        )
        .filter(F.col("estimated_count") >= 1.5 * max_error * F.col("total"))
        .drop("total")
    )


def session_filter(replica: DataFrame) -> DataFrame:
    """Build a Bloom filter of the replica's sessions as a table of 64-bit words, using about 3 bytes per session.

    All bits for a key fall in one word, so the filter is built with a group-by and probed with a join. Unlike a
    single bit array, it does not have to fit in one machine's memory.
    """
    keys = replica.select(session_key().alias("key")).dropna()
    [[num_sessions]] = keys.agg(F.approx_count_distinct("key")).collect()
    num_words = num_sessions // _KEYS_PER_WORD + 1
    word_index, bitmask = bloom_position(F.col("key"), num_words)
    bloom_filter = keys.groupBy(word_index.alias("word_no")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    return bloom_filter.withColumn("words", F.lit(num_words).cast("long"))


def flag_maybe_stored_sessions(trail: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each session's event count and a `maybe_stored` Bloom filter flag, which has no false negatives."""
    [[num_words]] = bloom_filter.select("words").take(1) or [[1]]
    word_index, bitmask = bloom_position(session_key(), num_words)
    sessions = (
        trail.filter(F.isnotnull("sessionid"))
        .groupBy("sessionid")
        .agg(F.count("*").alias("event_count"))
    )
    return sessions.join(bloom_filter, word_index == F.col("word_no"), "left").select(
        "sessionid",
        "event_count",
        F.col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("maybe_stored"),
    )
