"""Read the source tables with their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from trailkeeper import layouts
from trailkeeper.sources.replicas import Target, create_replica
from trailkeeper.sources.table import Table
from trailkeeper.workspace import new_workspace_path


class Source(Protocol):
    """Interface for reading the tables in `layouts.SCHEMAS_BY_TABLE`: a `Folder` or a `jdbc.Database`."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...

    def newest(self, num_events: int) -> tuple[DataFrame, DataFrame]:
        """Return trail and base rows covering at least the latest `num_events` events."""


class FolderWithStores(str):
    """A source directory path with `stores` that override some of its tables. Any job accepts it."""

    stores: Mapping[str, Target]

    def __new__(cls, path: str, stores: Mapping[str, Target]) -> "FolderWithStores":
        instance = super().__new__(cls, path)
        instance.stores = stores
        return instance


@dataclass(frozen=True)
class Folder:
    """A directory that stores each table as a file or subdirectory named `<table>.parquet`."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        if store := self._store(table):
            return store.read()
        return self.spark.read.schema(layouts.SCHEMAS_BY_TABLE[table]).parquet(
            self.location(table)
        )

    def newest(self, num_events: int) -> tuple[DataFrame, DataFrame]:
        """Return the full trail and base store, since Spark prunes file scans automatically."""
        return scan_audit_trail(self), scan_base_store(self)

    def working_copy(self, table: str) -> Table:
        """Create a writable copy of `table` in the shared workspace. The original is never modified."""
        path = new_workspace_path(self.spark, table)
        store = self._store(table)
        replica = create_replica(
            self.spark,
            path,
            layouts.SCHEMAS_BY_TABLE[table],
            seed=None if store else self.location(table),
        )
        if store:
            replica.append(store.read())
        return replica

    def _store(self, table: str) -> Target | None:
        return (
            self.path.stores.get(table)
            if isinstance(self.path, FolderWithStores)
            else None
        )


def scan_audit_trail(source: Source) -> DataFrame:
    """Read the events in the unified audit trail."""
    return source.read("unified_trail")


def scan_base_store(source: Source) -> DataFrame:
    """Read the base table that stores each event's SQL statement."""
    return source.read("unified_base")


def scan_legacy_trail(source: Source) -> DataFrame:
    """Read the legacy audit trail, which the unified trail replaced."""
    return source.read("legacy_trail")
