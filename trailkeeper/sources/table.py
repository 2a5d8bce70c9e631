"""Versioned Parquet tables with atomic commits.

A plain Parquet folder exposes partial data after an interrupted append, and cannot be overwritten by a query
that reads from it. So Spark writes each load to its own folder, and a numbered manifest then lists the folders
that make up the table:

    replica/load=x3f9c.../part-*.parquet
    replica/_versions/2.json

Files are immutable, and only the writer that created them may delete them. A table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailkeeper.operators.columns import select_layout
from trailkeeper.sources.filesystem import FileSystem
from trailkeeper.workspace import new_workspace_path

# The "x" prevents Spark from inferring a numeric partition type for the load ID.
_LOAD_PREFIX = "load=x"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot. `progress` holds the checkpoint state that writers need to resume."""

    number: int = 0
    layout: dict[str, Any] | None = None
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    progress: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class WriteStep:
    """A writer ID and sequence number that identify a unit of work, such as a streaming micro-batch."""

    writer: str
    number: int


def get_partition_value(folder: str, column: str) -> str | None:
    """Return the string value of a partition column from a folder path, or None if it is null or absent."""
    partition_values = (
        dict(segment.split("=", 1) for segment in folder.split("/"))
        if _is_load_folder(folder)
        else {}
    )
    value = partition_values.get(column, _NULL_PARTITION)
    return None if value == _NULL_PARTITION else unquote(value)


@dataclass
class Table:
    """A versioned table at `path`. An existing table loads its schema and partitioning from its manifest.

    A new table without an explicit `layout` takes its schema from the first DataFrame written.
    """

    spark: SparkSession
    path: str
    layout: StructType | None = None
    partition_by: Sequence[str] = ()
    step: WriteStep | None = None
    _seen: TableVersion = field(default=TableVersion(), repr=False, compare=False)
    _own_loads: set[str] = field(default_factory=set, repr=False, compare=False)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str, **kwargs: Any) -> Table:
        """Return a new table in the session's shared workspace."""
        return cls(spark, new_workspace_path(spark, label), **kwargs)

    def exists(self) -> bool:
        return self.version().number > 0

    def create(self, seed: str | None = None) -> Table:
        """Create the table if it does not exist.

        With `seed`, the table starts as a shallow clone of the files at that path. They are referenced
        rather than copied, so they must stay in place. They are never modified.
        """
        if not self.exists():
            if self._files.glob(f"{self.path}/*.parquet"):
                raise ValueError(
                    f"{self.path} holds plain files; give it as the seed of a table elsewhere"
                )
            self.commit(
                add=[FileSystem(self.spark, seed).resolve(seed)] if seed else []
            )
        return self

    def once(self, step: WriteStep) -> Table:
        """Return a handle to this table that skips a change already committed by `step`, making replays idempotent."""
        return dataclasses.replace(self, step=step)

    def has_taken_step(self) -> bool:
        """Return whether the step passed to `once` has already been committed."""
        return (
            bool(self.step)
            and self.version().progress.get(self.step.writer, -1) >= self.step.number
        )

    def read(
        self, folders: Sequence[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current snapshot, or only the given `folders`. Later commits do not affect the result."""
        current_version = self.version()
        folders = current_version.folders if folders is None else folders
        schema = schema or self.layout
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        reader = self.spark.read.format("parquet").schema(schema)
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return reader.load([]).limit(0)
        if self.partition_by:
            return (
                reader.option("basePath", self.path)
                .load(self.locations(folders))
                .to(schema)
            )
        return reader.load(self.locations(folders))

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df`, matching columns to the schema by name, and return the written rows."""
        return self.replace(df, folders=())

    def replace(
        self,
        df: DataFrame,
        folders: Iterable[str] | None = None,
        notes: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the whole table, or only the given `folders`, with `df` and return the written rows.

        `notes` names metadata columns for this change. They are returned but not added to the table schema.
        For `gather`, see `write`.
        """
        current_version = self.version()
        if self.has_taken_step():
            return self.read([])
        staged_folders = self.write(df, notes=notes, gather=gather)
        self.commit(
            add=staged_folders,
            drop=current_version.folders if folders is None else folders,
            after=current_version,
        )
        schema = StructType(self.layout.fields + [df.schema[name] for name in notes])
        return self.read(staged_folders, schema.toNullable())

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite) and return the written rows."""
        current_version = self.version()
        staged_folders = self.write(df)
        partitions = {folder.partition("/")[2] for folder in staged_folders}
        stale_folders = [
            folder
            for folder in current_version.folders
            if folder.partition("/")[2] in partitions
        ]
        self.commit(add=staged_folders, drop=stale_folders, after=current_version)
        return self.read(staged_folders)

    def merge_newest(self, num_folders: int) -> None:
        """Compact the latest `num_folders` folders into one load, so many small appends do not slow down reads."""
        latest_folders = [
            folder for folder in self.folders() if _is_load_folder(folder)
        ][-num_folders:]
        self.replace(self.read(latest_folders), latest_folders)

    def write(
        self,
        df: DataFrame,
        notes: Sequence[str] = (),
        split_by: Sequence[str] = (),
        gather: bool = True,
    ) -> list[str]:
        """Stage `df` in new folders, which are not visible to readers until committed.

        `split_by` names extra partition columns, whose folders can be committed separately. `gather` rebalances
        by the partition columns; disable it to avoid a shuffle when each task writes to only a few folders.
        """
        self.version()
        self.layout = self.layout or df.drop(*notes, *split_by).schema.toNullable()
        load_folder = _LOAD_PREFIX + uuid.uuid4().hex
        partition_columns = [*self.partition_by, *split_by]
        df = select_layout(df, self.layout, also=[*notes, *split_by])
        if partition_columns and gather:
            # Rebalancing yields few files per partition, while still splitting partitions too large for one task.
            df = df.hint("rebalance", *partition_columns)
        df.write.partitionBy(partition_columns).parquet(f"{self.path}/{load_folder}")
        self._own_loads.add(load_folder)
        if not partition_columns:
            return [load_folder]
        partition_paths = self._files.glob(
            "/".join(
                [self.path, load_folder, *(f"{name}=*" for name in partition_columns)]
            )
        )
        return [
            location[location.rindex(load_folder) :] for location in partition_paths
        ]

    def commit(
        self,
        add: Iterable[str] = (),
        drop: Iterable[str] = (),
        progress: Mapping[str, Any] | None = None,
        after: TableVersion | None = None,
    ) -> None:
        """Commit the next version. Fails if another writer has committed since version `after`."""
        current_version = after or self.version()
        dropped_folders = set(drop)
        if self.layout is None:
            raise ValueError(f"the table at {self.path} needs a layout")
        step_progress = {self.step.writer: self.step.number} if self.step else {}
        next_version = TableVersion(
            number=current_version.number + 1,
            layout=self.layout.jsonValue(),
            partition_by=self.partition_by,
            folders=[
                *(
                    folder
                    for folder in current_version.folders
                    if folder not in dropped_folders
                ),
                *add,
            ],
            progress={**current_version.progress, **(progress or {}), **step_progress},
        )
        self._files.publish_text(
            self._version_file(next_version.number), json.dumps(vars(next_version))
        )
        self._seen = next_version

    def version(self) -> TableVersion:
        """Return the latest version. Numbers are contiguous, so an exponential search avoids listing all manifests."""
        latest_number, stride = self._seen.number, 1
        while stride:
            if self._files.exists(self._version_file(latest_number + stride)):
                latest_number = latest_number + stride
                stride = stride * 2
            else:
                stride //= 2
        if latest_number > self._seen.number:
            latest_version = TableVersion(
                **json.loads(self._files.read_text(self._version_file(latest_number)))
            )
            stored_schema = StructType.fromJson(latest_version.layout)
            if (
                self.layout
                and self.layout.simpleString() != stored_schema.simpleString()
            ):
                raise ValueError(
                    f"the table at {self.path} has another layout: {stored_schema.simpleString()}"
                )
            self._seen, self.layout, self.partition_by = (
                latest_version,
                stored_schema,
                latest_version.partition_by,
            )
        return self._seen

    def folders(self, **partition_filters: Collection[Any]) -> list[str]:
        """List the current folders that match `partition_filters`, which maps partition columns to allowed values."""
        folders = list(self.version().folders)
        for column, values in partition_filters.items():
            allowed_values = {None if value is None else str(value) for value in values}
            folders = [
                folder
                for folder in folders
                if get_partition_value(folder, column) in allowed_values
            ]
        return folders

    def locations(self, folders: Iterable[str] | None = None) -> list[str]:
        """Return the full paths of `folders` (by default, the current ones), for external readers."""
        folders = self.folders() if folders is None else folders
        return [
            f"{self.path}/{folder}" if _is_load_folder(folder) else folder
            for folder in folders
        ]

    def unused_locations(self) -> list[str]:
        """Return the paths of replaced or uncommitted loads. They are safe to delete while no job is running."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        used_loads = self._used_loads()
        load_paths = self._files.glob(f"{self.path}/{_LOAD_PREFIX}*")
        return [
            location
            for location in load_paths
            if location.rpartition("/")[2] not in used_loads
        ]

    def vacuum(self) -> int:
        """Delete unreferenced loads written by this instance and return the number deleted.

        DataFrames previously read from them become unreadable. Seed files and loads from other runs are not deleted;
        `unused_locations` lists the latter for the table's owner.
        """
        unused_loads = self._own_loads - self._used_loads()
        for load_folder in unused_loads:
            self._files.remove(f"{self.path}/{load_folder}")
        self._own_loads -= unused_loads
        return len(unused_loads)

    def _used_loads(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders()}

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number}.json"


@dataclass
class TableSubset:
    """A view of `table` that excludes the `spared` folders, for rewrites known not to affect them."""

    table: Table
    spared: Collection[str] = ()

    def folders(self) -> list[str]:
        return [folder for folder in self.table.folders() if folder not in self.spared]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        return self.table.read(self.folders() if folders is None else folders)

    def replace(
        self,
        df: DataFrame,
        folders: Iterable[str] | None = None,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        return self.table.replace(
            df, self.folders() if folders is None else folders, notes
        )


def _is_load_folder(folder: str) -> bool:
    return folder.startswith(_LOAD_PREFIX)
