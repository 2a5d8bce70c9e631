"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from hashlib import sha512
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailkeeper import layouts
from trailkeeper.sources.table import Table

Record = Mapping[str, Any]

NOON = datetime(2025, 10, 7, 12)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`, an arbitrary reference time."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def make_event(
    sessionid: int | str | None, time: datetime | None, **columns: Any
) -> dict[str, Any]:
    """Build an audit event with identical local and UTC timestamps."""
    return {
        "sessionid": sessionid,
        "event_timestamp": time,
        "event_timestamp_utc": time,
        **columns,
    }


def make_large_events(number: int, days: int) -> list[dict[str, Any]]:
    """Build `number` events spread over `days`, with long synthetic hostnames that resist compression."""
    hosts = (
        "".join(sha512(f"{n} {part}".encode()).hexdigest() for part in range(8))
        for n in range(number)
    )
    return [
        make_event(n, at(days=days * n / number), entry_id=1, userhost=host)
        for n, host in enumerate(hosts)
    ]


def make_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from `records`, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType, records: Iterable[Record] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_parquet(path: Path, schema: StructType, records: Iterable[Record]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, records), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every library table to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in layouts.SCHEMAS_BY_TABLE.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, ()))
    return str(data_dir)


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return rows as a multiset of tuples, optionally projected to `columns`. Floats are rounded to nine decimals."""
    if columns:
        data = data.select(list(columns))
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(float(f"{v:.9f}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in ascending order, nulls last."""
    return sorted(
        (value for [value] in df.select(name).collect()),
        key=lambda value: (value is None, value),
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in layouts.SCHEMAS_BY_TABLE:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match the query result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:2]}\nmissing: {missing[:2]}"


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `job`. Files are polled because Spark may delete them at any time."""
    local_dirs = list(
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    file_sizes: dict[Path, int] = {}

    def poll_shuffle_bytes() -> int:
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum(file_sizes.values())

    initial_bytes = poll_shuffle_bytes()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.05).not_done:
            poll_shuffle_bytes()
    future.result()
    return poll_shuffle_bytes() - initial_bytes


def measure_baseline_shuffle_bytes(df: DataFrame) -> int:
    """Return the bytes written by one full shuffle of `df`, as a baseline for `measure_shuffle_bytes`."""
    return measure_shuffle_bytes(df.sparkSession, df.repartition(*df.columns).toArrow)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_commit(number: int) -> Iterator[None]:
    """Inject a failure just before the enclosed job's `number`-th commit, counted across all tables."""
    original_commit, attempts = Table.commit, count(1)

    def commit_or_fail(*args: Any, **kwargs: Any) -> None:
        if next(attempts) == number:
            raise RuntimeError("stopped by the test")
        original_commit(*args, **kwargs)

    with patch.object(Table, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
