"""Daily replica checksums that detect tampering even after the source has purged those days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.times import epoch_micros, event_day
from trailkeeper.operators.joins import compare_key_counts

# SHA-256 row hashes are summed in chunks of 15 hex digits, which fit a 64-bit integer.
_DIGEST_CHUNK_STARTS = (1, 16, 31, 46)


def compute_daily_checksums(replica_df: DataFrame, secret: str = "") -> DataFrame:
    """Compute each day's `row_count` and a `digest` that changes if any row is added, removed or modified.

    Row hashes are summed, so order and partitioning do not matter and no row is shuffled. Anyone who can
    compute the row hashes can forge the sums; to prevent this, pass a `secret` and store it separately.
    """
    values = [
        epoch_micros(name) if dtype == "timestamp_ntz" else F.col(name)
        for name, dtype in replica_df.dtypes
    ]
    strings_df = replica_df.select(
        event_day().alias("event_day"), *(value.cast("string") for value in values)
    )
    # Length-prefix each value so that moving a character between adjacent values changes the hash.
    fields_sql = ", ".join(
        f"coalesce(concat(octet_length(`{name}`), ':', `{name}`), '-')"
        for name in replica_df.columns
    )
    hashes_df = strings_df.toDF("event_day", *replica_df.columns).select(
        "event_day",
        F.sha2(F.concat(F.lit(secret), F.expr(f"concat({fields_sql})")), 256).alias(
            "digest"
        ),
    )
    chunk_sums = [
        F.sum(F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28)"))
        for start in _DIGEST_CHUNK_STARTS
    ]
    digest = F.sha2(F.concat_ws(" ", *chunk_sums), 256)
    return hashes_df.groupBy("event_day").agg(
        F.count("*").alias("row_count"), digest.alias("digest")
    )


def find_checksum_mismatches(
    replica_df: DataFrame, checksums_df: DataFrame, secret: str = ""
) -> DataFrame:
    """Return the daily checksums in `checksums_df` that no longer match the replica."""
    comparison_df = compare_key_counts(
        checksums_df, compute_daily_checksums(replica_df, secret), checksums_df.columns
    )
    return comparison_df.filter("right_rows = 0").select(checksums_df.columns)
