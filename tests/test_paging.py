from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    to_multiset,
    column,
    make_event,
    frame,
    settings,
    write_tables,
)
from trailkeeper.functions.times import time_literal
from trailkeeper.layouts import BASE, TRAIL
from trailkeeper.operators import enrich, lookups, ordering, paging
from trailkeeper.sources.files import Folder, scan_base_store, scan_audit_trail


@pytest.fixture
def seven(spark):
    """Return seven events, where session n is the n-th most recent."""
    return frame(spark, TRAIL, [make_event(n, at(minutes=-n)) for n in range(1, 8)])


def test_fixed_size_pages_cover_trail_without_overlap(seven):
    pages = paging.page_detail(seven, range(1, 6), size=2)
    assert sorted(to_multiset(pages, "sessionid", "page_no", "rnum")) == [
        (n, (n + 1) // 2, n) for n in range(1, 8)
    ]


def test_ranked_pages_grow_and_overlap(seven):
    ranks_by_page = {1: [1, 2], 2: [3, 4, 5, 6], 3: [5, 6, 7], 4: [7]}
    expected = [
        (page, rn, rnum)
        for page, ranks in ranks_by_page.items()
        for rnum, rn in enumerate(ranks, start=1)
    ]
    assert (
        sorted(
            to_multiset(
                paging.page_ranked(seven, range(1, 6), size=2), "page_no", "rn", "rnum"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "request_", [{"pages": 0}, {"pages": [1, -1]}, {"pages": []}, {"size": 0}]
)
def test_invalid_page_request_raises_value_error(seven, request_):
    with pytest.raises(ValueError):
        paging.page_ranked(seven, **request_)


def test_enriched_page_joins_before_ranking(spark):
    trail = [
        make_event(1, at(9)),
        make_event(1, at(9)),
        make_event(None, at(8)),
        make_event(2, at(7)),
        make_event(3, None),
    ]
    base = [make_event(1, at(9), sql_text="b"), make_event(1, at(9), sql_text="a")]
    base += [
        make_event(*key, sql_text="no match")
        for key in [(None, at(8)), (2, at(7.000001)), (3, None)]
    ]
    page = paging.page_enriched(frame(spark, TRAIL, trail), frame(spark, BASE, base))
    expected = [
        (3, None),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (None, None),
        (2, None),
    ]
    assert [
        row[1:] for row in sorted(to_multiset(page, "rn", "sessionid", "sql_text"))
    ] == expected


@pytest.mark.parametrize(
    "module, limit",
    [(ordering, "TOP_K_ROWS"), (paging, "TOP_K_ROWS"), (paging, "TOP_K_INPUT")],
)
def test_page_is_unchanged_when_top_k_limits_are_exceeded(
    spark, tangled_dir, monkeypatch, module, limit
):
    source = Folder(spark, tangled_dir)
    expected = to_multiset(
        paging.page_enriched(scan_audit_trail(source), scan_base_store(source), 3)
    )
    monkeypatch.setattr(module, limit, 10)
    assert (
        to_multiset(
            paging.page_enriched(scan_audit_trail(source), scan_base_store(source), 3)
        )
        == expected
    )


def test_pages_include_null_timestamps_sorted_first_or_last(spark):
    events = [make_event(n, None, dbusername=str(n)) for n in range(4)] + [
        make_event(9, at(), dbusername="9")
    ]
    assert column(
        paging.page_enriched(frame(spark, TRAIL, events), frame(spark, BASE), size=2),
        "sessionid",
    ) == [0, 1]
    assert column(
        paging.page_base(frame(spark, BASE, events), size=2), "dbusername"
    ) == ["0", "9"]


def test_page_pushes_timestamp_predicate_down_to_both_scans(spark, tmp_path, capsys):
    events = [make_event(n, at(minutes=-n)) for n in range(9)]
    source = Folder(
        spark, write_tables(tmp_path, unified_trail=events, unified_base=events)
    )
    paging.page_enriched(
        scan_audit_trail(source), scan_base_store(source), size=3
    ).explain("formatted")
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(pushed_filters) == 2
    assert all(
        "GreaterThanOrEqual(event_timestamp,2025-10-07T11:58)" in line
        for line in pushed_filters
    )


def test_row_numbering_is_contiguous_and_distributes_hot_key(spark):
    df = spark.range(0, 9000, 1, 12).select(
        F.when(F.col("id") % 2 == 0, 4500).otherwise(F.col("id")).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = ordering.number_rows(df, [F.desc("key")], "n").withColumn(
            "task", F.spark_partition_id()
        )
    assert sorted(to_multiset(numbered, "n", "key")) == list(
        enumerate(reversed(column(df, "key")), start=1)
    )
    assert max(to_multiset(numbered, "task").values()) < 9000 / 4


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_key_returns_first_rows_of_each_key(spark, count):
    df = spark.range(0, 6000, 1, 3).withColumn(
        "key", F.when(F.col("id") % 2 == 0, "even")
    )
    top_rows = ordering.top_n_per_key(df, ["key"], ["id"], count, "place")
    assert sorted(to_multiset(top_rows, "id", "place")) == [
        (n, n // 2 + 1) for n in range(2 * count)
    ]


def test_events_of_day_defaults_to_today(spark):
    trail = frame(
        spark,
        TRAIL,
        [
            make_event(1, datetime.now()),
            make_event(2, datetime(2001, 1, 1)),
            make_event(3, None),
        ],
    )
    assert to_multiset(
        enrich.events_of_day(trail, frame(spark, BASE)), "sessionid", "rn"
    ) == {(1, 1): 1}


def test_lookup_by_key_returns_latest_match(spark):
    df = frame(
        spark, TRAIL, [make_event(1, at(1)), make_event(1, at(2)), make_event(2, at(3))]
    )
    assert column(lookups.lookup_by_key(df, "sessionid", 1), "event_timestamp") == [
        at(2)
    ]
    assert column(
        lookups.lookup_by_key(df, "event_timestamp", time_literal(at(3))), "sessionid"
    ) == [2]
    assert lookups.lookup_by_key(df, "sessionid", None).isEmpty()
