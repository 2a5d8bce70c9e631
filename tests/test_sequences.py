"""Test that chunked operators match standard window functions, which process each key in a single task."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import to_multiset
from trailkeeper.operators.sequences import with_running_aggregates, with_lag_columns
from trailkeeper.workspace import create_small_dataframe


@pytest.fixture
def rows(spark):
    rng = Random(3)
    positions = rng.sample(range(-500, 500), 300)
    records = [
        (rng.choice(["hot", "hot", "a", None]), n, rng.choice([None, n % 7, -2]))
        for n in positions
    ]
    return create_small_dataframe(
        spark, records, "key string, position long, value long"
    )


@pytest.mark.parametrize("chunk_bits", [0, 4, 20])
def test_with_lag_columns_matches_window_lag(rows, chunk_bits):
    chunked = with_lag_columns(
        rows,
        ["key"],
        ["position"],
        F.shiftright("position", chunk_bits),
        before="value",
    )
    expected = rows.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("position"))
    )
    assert to_multiset(chunked) == to_multiset(expected)


@pytest.mark.parametrize("keys, chunk_bits", [(["key"], 0), (["key"], 4), ([], 4)])
def test_with_running_aggregates_matches_window_aggregates(rows, keys, chunk_bits):
    chunk = F.shiftright("position", chunk_bits)
    value = F.col("value")
    chunked = with_running_aggregates(
        rows, keys, ["position"], chunk, total=(F.sum, value), peak=(F.max, value)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert to_multiset(chunked) == to_multiset(
        rows.select(
            "*",
            F.sum(value).over(preceding_window),
            F.max(value).over(preceding_window),
        )
    )
