"""Recovery of a lost audit trail from its remaining replicas, polled rows and dumps."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.text import clean_text
from trailkeeper.layouts import CORE_COLUMNS, EVENT_KEY
from trailkeeper.operators.joins import semi_join_on_keys
from trailkeeper.operators.ordering import time_key_first
from trailkeeper.replication.transfers import typed_identifiers, unreadable_identifier
from trailkeeper.sources.dumps import parse_dump
from trailkeeper.sources.files import Source
from trailkeeper.sources.polls import parse_polled_rows
from trailkeeper.sources.table import Table
from trailkeeper.workspace import stage

ORIGINS = ("pg", "polls", "mysql", "dump")


def rebuild_trail(
    source: Source,
    target: Table,
    disputes: Table,
    quarantine: Table,
    precedence: Sequence[str] = ORIGINS,
) -> DataFrame:
    """Overwrite `target` with one row per event found in any origin in `precedence`, and return it.

    Each event takes its columns and `origin` from its first row, ordered by precedence and then by value, and its
    SQL text from the first row with non-empty text. If its rows conflict on a trail column, it is flagged `is_disputed`
    and every version is written to `disputes`. Malformed rows go to `quarantine` with their origin and reason.
    """
    if not precedence or len(set(precedence) & set(ORIGINS)) != len(precedence):
        raise ValueError(
            f"precedence lists some of {', '.join(ORIGINS)}, each once; got {precedence}"
        )
    rows = stage(
        reduce(
            DataFrame.union,
            (_prepare_origin_rows(source, origin) for origin in precedence),
        )
    )
    quarantine.replace(
        rows.filter("reason IS NOT NULL").select("origin", "reason", "raw")
    )

    payload_columns = [name for name in CORE_COLUMNS if name not in EVENT_KEY]
    origin_rank = F.array_position(F.lit(list(precedence)), F.col("origin")).cast("int")
    payload = F.struct(
        *(
            field
            for name in payload_columns
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        )
    )
    ranked_text = F.when(
        F.col("sql_text") != "", F.struct(origin_rank, payload, "sql_text")
    )
    accepted = rows.filter("reason IS NULL")
    events = accepted.groupBy(time_key_first(EVENT_KEY)).agg(
        F.min(F.struct(origin_rank, payload.alias("values"), "origin")).alias("first"),
        F.min(ranked_text)["sql_text"].alias("sql_text"),
        F.bit_count(
            F.bit_or(F.call_function("shiftleft", F.lit(1), origin_rank))
        ).alias("origin_count"),
        (F.min(payload) != F.max(payload)).alias("is_disputed"),
    )
    columns = [
        f"first.values.{name}" if name in payload_columns else name
        for name in CORE_COLUMNS
    ]
    rebuilt = target.replace(
        events.select(
            *columns, "sql_text", "first.origin", "origin_count", "is_disputed"
        )
    )
    versions = accepted.select(*CORE_COLUMNS, "origin")
    disputes.replace(
        semi_join_on_keys(versions, rebuilt.filter("is_disputed"), EVENT_KEY).distinct()
    )
    return rebuilt


def _prepare_origin_rows(source: Source, origin: str) -> DataFrame:
    """Read one origin and normalize it to the trail schema. Rejected rows have a `reason` and keep their `raw` record."""
    identifier_error = F.concat(F.lit("invalid "), unreadable_identifier())
    if origin == "pg":
        rows = source.read("pg_replica")
        column_exprs = dict.fromkeys(["reason", "raw"], F.lit(None).cast("string"))
    elif origin == "polls":
        rows = parse_polled_rows(source.read("polled_rows"))
        raw = F.struct("poll_id", "column_names", "cells")
        column_exprs = {
            "reason": F.nullif("status", F.lit("ok")),
            "raw": F.to_json(raw),
        }
    elif origin == "mysql":
        rows = source.read("mysql_replica")
        column_exprs = typed_identifiers() | {
            "reason": identifier_error,
            "raw": F.to_json(F.struct(*rows.columns)),
        }
    else:
        rows = parse_dump(source.read("replica_dump"))
        raw = F.coalesce("line_text", F.to_json(F.struct(*rows.columns)))
        column_exprs = typed_identifiers() | {
            "reason": F.coalesce("reason", identifier_error),
            "raw": raw,
        }
    return rows.withColumns(column_exprs).select(
        *CORE_COLUMNS,
        clean_text("sql_text").alias("sql_text"),
        F.lit(origin).alias("origin"),
        "reason",
        F.when(F.isnotnull("reason"), F.col("raw")).alias("raw"),
    )
