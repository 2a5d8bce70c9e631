"""Spark session utilities for operators: distributing code to executors and materialising intermediate results."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeeper.llm.batches import BLOCK_BYTES, iter_text_blocks
from trailkeeper.sources.filesystem import FileSystem
from trailkeeper.workspace import new_workspace_path, stage

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-code.zip"

# Rough estimate, used only to split work into evenly sized groups.
BYTES_PER_WORD = 6

_LOW_FOOTPRINT_CONF = {
    # Upstream shuffle files are no longer needed once the result is materialised.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is buffered in both the JVM and the Python worker, which processes only one block at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES),
}


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to Python workers once per application, unless it was already submitted as an archive."""
    context = spark.sparkContext
    if not _PACKAGE.is_dir() or any(
        name.endswith(_ARCHIVE) for name in context.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    path = f"{new_workspace_path(spark, 'code')}/{_ARCHIVE}"
    fs = FileSystem(spark, path)
    fs.publish(path, buffer.getvalue())
    context.addPyFile(fs.resolve(path))


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release freed memory to the operating system when the context exits.

    Arrow's pool and the C allocator would otherwise retain it. Spark keeps idle Python workers alive, so an
    executor would hold the peak memory of every idle worker on top of what its active workers use.
    """
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)


def map_tables(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition. It must yield tables matching `schema`."""
    distribute_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from (
                batch for table in func(batches) for batch in table.to_batches()
            )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each group. It must return a table matching `schema`."""
    distribute_package(groups.session)

    def process_group(table: pa.Table) -> pa.Table:
        with _release_memory_on_exit():
            return func(table)

    return groups.applyInArrow(process_group, schema)


def with_text_measures(
    docs: DataFrame, setup: Callable[[], Callable[[pa.Array], dict]], schema: str
) -> DataFrame:
    """Add the columns in `schema`, computed from `text` alone, replacing any columns of the same name.

    `setup` runs once per task and returns a function that computes the columns for a block of texts.
    """
    distribute_package(docs.sparkSession)

    def measure_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = setup()
        for texts in batches:
            for _, block in iter_text_blocks(
                [pa.record_batch({"text": texts})], BLOCK_BYTES
            ):
                yield pa.record_batch(measure(block)).to_struct_array()

    @F.arrow_udf(schema)
    def measure_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            yield from measure_blocks(batches)

    struct_col = unique_column_name(docs, "measures")
    columns = {
        name: F.col(struct_col)[name] for name in StructType.fromDDL(schema).names
    }
    return (
        docs.withColumn(struct_col, measure_udf("text"))
        .withColumns(columns)
        .drop(struct_col)
    )


def materialise(df: DataFrame) -> DataFrame:
    """Stage `df` with settings that reduce disk and memory usage, then restore the session's configuration."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            conf.set(name, value)
        return stage(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so that other input columns cannot collide with an operator's columns."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def row_key() -> Column:
    """Build a join key that distinguishes documents with duplicate ids. It is never null, so equi-joins lose no rows."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_surrogate_keys(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a surrogate key, `handle`, that rows share only if both columns match.

    The key is the id where that is unique, since ids compress far better than hashes, and otherwise a hash of both.
    """
    df = select_id_and_text(docs)
    ambiguous_ids = materialise(
        df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    if ambiguous_ids.isEmpty():
        return df.withColumn("handle", F.col("doc_id"))
    # Without the constant, an all-null row would hash to the seed, which is small enough to collide with an id.
    surrogate_key = F.coalesce(
        F.when(F.isnull("count"), F.col("doc_id")),
        F.xxhash64(F.lit(0), "doc_id", "text"),
    )
    return df.join(ambiguous_ids, "doc_id", "left").select(
        "doc_id", "text", surrogate_key.alias("handle")
    )


def estimate_corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the document count and estimated word count, used to split work into evenly sized groups."""
    num_docs, total_bytes = docs.select(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return num_docs, (total_bytes or 0) // BYTES_PER_WORD


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
