"""Read landing folders as streams and process each micro-batch exactly once."""

import time
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trailkeeper.sources.files import Folder
from trailkeeper.sources.filesystem import FileSystem
from trailkeeper.sources.table import WriteStep, Table
from trailkeeper.workspace import new_workspace_path

# Number of micro-batches between compactions of small appends.
MERGE_EVERY = 256

# Small enough to spread a replayed micro-batch across several tasks.
_REPLAY_ROWS_PER_FILE = 50_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    layout: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in `path` as a stream."""
    # By default, Spark ignores files over a week older than the latest one, which could skip restored files.
    reader = spark.readStream.schema(layout).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_table(source: Folder, table: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about `num_batches` micro-batches, to backfill a streaming job.

    The stream reads whole files, so a table with too few is first copied into smaller files, preserving row order.
    """
    df = source.read(table)
    path = source.location(table)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        path = new_workspace_path(source.spark, f"{table}-arrivals")
        num_files = _split_into_files(
            df, path, min(ceil(df.count() / num_batches), _REPLAY_ROWS_PER_FILE)
        )
    # Distribute the files evenly, leaving at least one for the last micro-batch.
    files_per_batch = min(
        ceil(num_files / num_batches), (num_files - 1) // max(num_batches - 1, 1)
    )
    return read_parquet_stream(source.spark, path, df.schema, files_per_batch)


def _split_into_files(rows: DataFrame, path: str, rows_per_file: int) -> int:
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    file_system = FileSystem(rows.sparkSession, path)
    files = sorted(file_system.glob(f"{path}/*.parquet"))
    # Set modification times explicitly: the stream reads the oldest file first, but write tasks finish in any order.
    now_millis = time.time_ns() // 1_000_000
    for index, file in enumerate(files):
        file_system.set_modified(file, now_millis - len(files) + index)
    return len(files)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, WriteStep], object],
    target: Table,
    interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` on a micro-batch every `interval`. If it is None, process the available data and stop.

    The checkpoint is stored under `target`, so a restart resumes from the saved offsets. Spark then retries any
    unfinished micro-batch; `process_batch` must make that idempotent by writing through `table.once(step)`.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, WriteStep(f"stream {query_id}", batch_id))

    writer = stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{target.path}/_stream"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def compact_appends(step: WriteStep, *tables: Table) -> None:
    """Periodically compact tables that gain a folder per micro-batch, to keep file listing fast.

    Call this at the end of every micro-batch.
    """
    if (step.number + 1) % MERGE_EVERY == 0:
        for table in tables:
            table.merge_newest(MERGE_EVERY)
