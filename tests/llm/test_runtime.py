"""Tests that Python workers release task memory once the task completes."""

import os
import re
from pathlib import Path

import pyarrow as pa
import pytest

from trailkeeper.llm import runtime

MEMORY_USAGE_SCHEMA = "worker bigint, busy_kb bigint, used_kb bigint"

TASKS = {
    "partition": lambda df, func: runtime.map_tables(
        df, lambda tables: (pa.table(func()) for _ in tables), MEMORY_USAGE_SCHEMA
    ),
    "group": lambda df, func: runtime.map_groups(
        df.groupBy("text"), lambda _: pa.table(func()), MEMORY_USAGE_SCHEMA
    ),
    "text": lambda df, func: runtime.with_text_measures(
        df, lambda: lambda _: func(), MEMORY_USAGE_SCHEMA
    ),
}


@pytest.mark.parametrize("task", TASKS.values(), ids=TASKS)
def test_worker_releases_memory_after_task(spark, task):
    def read_anon_rss_kb(pid):
        return int(
            re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
        )

    def allocate_memory():
        allocation = pa.chunked_array([pa.repeat(n, 1 << 17) for n in range(200)])
        return {
            "worker": [os.getpid()],
            "busy_kb": [read_anon_rss_kb("self")],
            "used_kb": [allocation.nbytes >> 10],
        }

    [row] = task(
        spark.range(1, numPartitions=1).selectExpr("string(id) AS text"),
        allocate_memory,
    ).collect()
    assert read_anon_rss_kb(row.worker) < row.busy_kb - 0.75 * row.used_kb
