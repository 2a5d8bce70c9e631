"""Strict parsing of JSON Lines dumps of a key-checked replica."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trailkeeper.functions.times import parse_timestamp_exact
from trailkeeper.functions.values import prevent_inlining
from trailkeeper.layouts import MYSQL_REPLICA, STRING, TIME
from trailkeeper.operators.columns import first_violation

_TIMESTAMP_COLUMNS = [field.name for field in MYSQL_REPLICA if field.dataType == TIME]

# Read timestamps as strings, because the JSON reader would accept formats other than the expected one.
_RAW_LINE_SCHEMA = StructType(
    [
        StructField(field.name, STRING) if field.name in _TIMESTAMP_COLUMNS else field
        for field in MYSQL_REPLICA
    ]
).add("_unparsed", STRING)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# `from_json` ignores trailing content after the first object. Wrapping the line in an array exposes it
# as a parse error or an extra element.
_IS_SINGLE_JSON_OBJECT = r"""
    line_text RLIKE r'\A\s*\{' AND json_array_length(concat('[', line_text, ', 0]')) <=> 2
"""

# Matches numbers in string fields. They are quoted so the JSON reader does not reformat them (`1e3` to `1000.0`).
_STRING_COLUMNS_PATTERN = "|".join(
    field.name for field in MYSQL_REPLICA if field.dataType == STRING
)
_UNQUOTED_NUMBER_PATTERN = rf'([{{,]\s*"(?:{_STRING_COLUMNS_PATTERN})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}])'


def parse_dump(lines_df: DataFrame) -> DataFrame:
    """Return each line's `line_id` and parsed fields. Invalid lines also have a `reason` and their `line_text`."""
    quoted_json = F.regexp_replace("line_text", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    parsed_df = lines_df.withColumn(
        "line",
        prevent_inlining(
            F.from_json(quoted_json, _RAW_LINE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    line = F.col("line")
    timestamps = {
        name: parse_timestamp_exact(line[name], "T") for name in _TIMESTAMP_COLUMNS
    }
    checks = {
        "no text": F.col("line_text").isNull(),
        "not one JSON object": ~F.expr(_IS_SINGLE_JSON_OBJECT),
        "unreadable field": line["_unparsed"].isNotNull(),
        "no uuid": line["uuid"].isNull(),
        **{
            f"invalid {name}": line[name].isNotNull() & timestamp.isNull()
            for name, timestamp in timestamps.items()
        },
    }
    fields = [
        timestamps.get(name, line[name]).alias(name) for name in MYSQL_REPLICA.names
    ]
    validated_df = parsed_df.select(
        "line_id", *fields, first_violation(checks).alias("reason"), "line_text"
    )
    return validated_df.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )
