"""Parse polled rows, which store their values by position, into events with named, typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from trailkeeper import layouts
from trailkeeper.functions.text import ascii_lower
from trailkeeper.functions.times import parse_timestamp_exact
from trailkeeper.functions.values import prevent_inlining, parse_integer
from trailkeeper.operators.columns import column_names_array
from trailkeeper.sources.table import Table, get_partition_value

POLL_KEY = ("poll_id", "polled_at")
FIELDS = (*layouts.CORE_COLUMNS, "sql_text", "rn", "rnum")


def has_valid_shape() -> Column:
    """Return a predicate that checks that a polled row has exactly one cell per column name."""
    return (
        F.array_size("cells").eqNullSafe(F.array_size("column_names"))
        & F.col("cells").isNotNull()
    )


def with_fields(polls_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `fields`, a subset of `FIELDS`, as string columns.

    Each value is the cell at the first matching column name, ignoring ASCII case. The name lookup costs
    more than reading the row, so it is skipped when `column_names` starts with the standard header.
    """
    needs_lookup = F.slice("column_names", 1, len(FIELDS)) != column_names_array(
        [name.upper() for name in FIELDS]
    )
    names = F.when(needs_lookup, F.transform("column_names", ascii_lower))
    indices = F.transform(
        column_names_array(fields),
        lambda name: F.array_position("_names", name).cast("int") - 1,
    )
    cell_exprs = [
        f"get(cells, coalesce(_places[{i}], {FIELDS.index(name)})) AS {name}"
        for i, name in enumerate(fields)
    ]
    return (
        polls_df.withColumn("_names", prevent_inlining(names))
        .withColumn("_places", prevent_inlining(F.when(F.isnotnull("_names"), indices)))
        .selectExpr(*polls_df.columns, *cell_exprs)
    )


def select_well_formed_fields(polls_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the poll key and `fields`, as strings, from rows with a valid shape."""
    return with_fields(polls_df.filter(has_valid_shape()), fields).select(
        *POLL_KEY, *fields
    )


def parse_polled_rows(polls_df: DataFrame) -> DataFrame:
    """Add the typed fields and a `status`: `ok`, `bad_shape`, or `bad_value` if a field fails to parse."""
    fields_to_parse = [
        layouts.PG_REPLICA[name]
        for name in FIELDS
        if layouts.PG_REPLICA[name].dataType != layouts.STRING
    ]
    non_null_count = F.expr(
        " + ".join(f"int({field.name} IS NOT NULL)" for field in fields_to_parse)
    )
    parsed_df = with_fields(polls_df, FIELDS).withColumns(
        {"_given": non_null_count} | {f.name: _parse_field(f) for f in fields_to_parse}
    )
    status = (
        F.when(~has_valid_shape(), "bad_shape")
        .when(non_null_count < F.col("_given"), "bad_value")
        .otherwise("ok")
    )
    return parsed_df.withColumn("status", prevent_inlining(status)).drop("_given")


def _parse_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    return (
        parse_timestamp_exact(raw_value)
        if field.dataType == layouts.TIME
        else parse_integer(raw_value, field.dataType)
    )


def ingest_polled_rows(
    polls_df: DataFrame, landing: Table, quarantine: Table
) -> DataFrame:
    """Write parsed valid rows to `landing` and raw invalid rows to `quarantine`.

    Returns all rows, with null fields for the invalid ones.
    """
    is_bad = F.col("status") != "ok"
    raw_columns = ["status", "column_names", "cells"]
    quarantine_exprs = {name: F.when(is_bad, F.col(name)) for name in raw_columns}
    parsed_df = parse_polled_rows(polls_df).withColumns(
        {"is_bad": is_bad} | quarantine_exprs
    )
    # Stage valid and invalid rows under the landing table in a single pass, then commit only the valid ones to it.
    folders = landing.write(
        parsed_df.select(*POLL_KEY, *FIELDS, *raw_columns, "is_bad"),
        raw_columns,
        split_by=["is_bad"],
        gather=False,
    )
    valid_folders, invalid_folders = (
        [f for f in folders if get_partition_value(f, "is_bad") == flag]
        for flag in ("false", "true")
    )
    invalid_df = quarantine.append(
        landing.read(invalid_folders, parsed_df.select(*POLL_KEY, *raw_columns).schema)
    )
    landing.commit(add=valid_folders)
    valid_df = landing.read(valid_folders)
    ingested_df = valid_df.select(*POLL_KEY, F.lit("ok").alias("status"), *FIELDS)
    return ingested_df.unionByName(
        invalid_df.select(*POLL_KEY, "status"), allowMissingColumns=True
    )
