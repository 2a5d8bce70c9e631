"""Create, read and append to replicas stored in files or in a relational database."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeeper.layouts import REQUIRED_COLUMNS
from trailkeeper.operators.columns import lowercase_columns, pad_to_layout
from trailkeeper.sources.table import Table


class Target(Protocol):
    """Interface for a replication target: a `Table` or a `jdbc.DatabaseTable`."""

    layout: StructType

    def create(self) -> "Target": ...

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> DataFrame: ...


def create_replica(
    spark: SparkSession, path: str, schema: StructType, seed: str | None = None
) -> Table:
    """Open the replica at `path`. If it does not exist, create it empty or from the Parquet files at `seed`."""
    return Table(spark, path, schema).create(seed)


def scan_replica(target: Target) -> DataFrame:
    """Read all rows in no particular order, creating the replica first if it does not exist."""
    return target.create().read()


def append_by_name(df: DataFrame, target: Target) -> DataFrame:
    """Append `df` by column name, like an INSERT with a column list. Omitted columns are null.

    Fails if a column is not in the target schema, or if any of the target's `REQUIRED_COLUMNS` is null or omitted.
    """
    df = lowercase_columns(df)
    unknown_columns = [name for name in df.columns if name not in target.layout.names]
    if unknown_columns:
        raise ValueError(f"the target has no column {', '.join(unknown_columns)}")
    not_null_checks = {
        name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
        for name in REQUIRED_COLUMNS
        if name in target.layout.names
    }
    return target.append(pad_to_layout(df, target.layout).withColumns(not_null_checks))


def append_columns(df: DataFrame, target: Target, columns: Sequence[str]) -> DataFrame:
    """Append only the listed columns of `df`."""
    return append_by_name(df.select(*columns), target)


def append_matching_columns(df: DataFrame, archive: Target) -> DataFrame:
    """Append the columns of `df` that exist in the archive's schema, ignoring the rest."""
    matching_columns = [
        name for name in df.columns if name.lower() in archive.layout.names
    ]
    return append_columns(df, archive, matching_columns)
