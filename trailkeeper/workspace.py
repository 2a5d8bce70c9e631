"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is held only on an executor, so losing one never loses a result.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="trailkeeper-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that downstream reads see the same rows in the same partitions."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to Parquet and read them back.

    Slower than `materialize`, but gives Spark accurate size statistics and enables column and partition pruning.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, "stage")
    rows.write.partitionBy(list(partition_by)).parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    return staged_df.select(rows.columns) if partition_by else staged_df


def join_side(rows: DataFrame, long_text: bool = False) -> DataFrame:
    """Prepare an aggregate for a join with a large, possibly skewed table.

    The aggregate is staged unless it is known to be small. Spark then broadcasts it if its actual size is under
    the threshold. Otherwise Spark shuffles both sides and can apply skew join optimisation, which it skips when
    one side comes directly from an aggregation on the join key. With `long_text`, the uncompressed size is
    measured before allowing a broadcast, as it can be twenty times the size on disk.
    """
    if is_broadcastable(rows) and not long_text:
        return rows
    staged_df = stage(rows)
    if long_text and is_broadcastable(staged_df):
        [[size_bytes]] = staged_df.select(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).collect()
        return (
            staged_df
            if (size_bytes or 0) <= _get_broadcast_threshold(rows)
            else staged_df.hint("merge")
        )
    return staged_df


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast threshold."""
    size_bytes = estimate_size_bytes(rows)
    return size_bytes is not None and size_bytes <= _get_broadcast_threshold(rows)


def has_broadcastable_inputs(rows: DataFrame) -> bool:
    """Return whether every source table of `rows` is within the auto-broadcast threshold."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return all(
        int(leaves.apply(i).stats().sizeInBytes()) <= _get_broadcast_threshold(rows)
        for i in range(leaves.size())
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int | None:
    """Return the optimiser's file-based size estimate for `rows`, or None if there are no statistics (e.g. JDBC)."""
    estimate = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    # Spark assumes exabytes for a source without statistics.
    return estimate if estimate < 2**56 else None


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs for a few `items` concurrently, in the caller's job group."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
