"""Search and group audited statements by their full SQL text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.text import ascii_lower, statement_shape
from trailkeeper.functions.values import prevent_inlining


def search_sql_text(base_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per statement and matching term, with its first position and occurrence count.

    Terms are matched literally, ignoring ASCII case.
    """
    if not terms or not all(terms):
        raise ValueError("give at least one search term, and no empty one")
    text, search_term = F.col("text"), F.col("needle")
    term_structs = [
        F.struct(F.lit(term).alias("term"), ascii_lower(F.lit(term)).alias("needle"))
        for term in dict.fromkeys(terms)
    ]
    matched_bytes = F.octet_length(text) - F.octet_length(F.replace(text, search_term))
    return (
        base_df.filter(F.isnotnull("sql_text"))
        .withColumn("text", prevent_inlining(ascii_lower("sql_text")))
        .select("*", F.inline(F.array(*term_structs)))
        .filter(text.contains(search_term))
        .select(
            "sessionid",
            "event_timestamp",
            "dbusername",
            "action_name",
            "term",
            F.position(search_term, text).alias("first_position"),
            (matched_bytes / F.octet_length(search_term))
            .cast("int")
            .alias("occurrences"),
        )
    )


def summarize_statement_patterns(base_df: DataFrame) -> DataFrame:
    """Group statements by their text without literals, with statement and account counts and first and last seen times."""
    return (
        base_df.filter(F.isnotnull("sql_text"))
        .withColumn("shape", prevent_inlining(statement_shape("sql_text")))
        .filter(F.col("shape") != "")
        .groupBy("shape")
        .agg(
            F.count("*").alias("statement_count"),
            F.count_distinct("dbusername").alias("account_count"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
