"""Export DataFrames as JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.operators.columns import lowercase_columns
from trailkeeper.sources.exports import export

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "mode": "FAILFAST",
}


def export_json(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the export at `path` with `df` and return the data as read back. See `export`.

    The output is UTF-8, with lowercase field names, explicit nulls and microsecond precision.
    """
    return export(lowercase_columns(df), path, "json", partition_by, **_JSON_OPTIONS)


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a `line` column, in the same format as `export_json`."""
    return lowercase_columns(df).select(
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("line")
    )
