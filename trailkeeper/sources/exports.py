"""Idempotent file exports for downstream tools: a standard reader sees each row once, even after reruns.

New files are written to a staging directory and then moved into place. Replaced files are archived under
`_replaced`, which readers skip. An interruption during the moves leaves rows missing until the job is rerun.
"""

import uuid

from pyspark.sql import DataFrame

from trailkeeper.sources.filesystem import FileSystem


def export(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Overwrite the export at `path`, or only the partitions present in `rows`, and read back the full export.

    Raises `FileExistsError` if the directory is neither empty nor a previous export.
    """
    spark = rows.sparkSession
    run_id = uuid.uuid4().hex
    fs = FileSystem(spark, path)
    staging_path = f"{path}/_incoming/{run_id}"
    if fs.names(path) and not fs.exists(f"{path}/_incoming"):
        raise FileExistsError(f"{path} is neither empty nor an earlier export")

    writer = (
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else rows.write
    )
    writer.options(**options).save(staging_path, file_format)
    existing, staged = (
        {name for name in fs.names(directory) if name[0] not in "_."}
        for directory in (path, staging_path)
    )
    fs.move(
        existing & staged if partition_by else existing,
        path,
        f"{path}/_replaced/{run_id}",
    )
    fs.move(staged, staging_path, path)
    return spark.read.load(path, file_format, rows.schema, **options).select(
        rows.columns
    )
