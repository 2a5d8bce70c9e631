"""Paginate the audit trails.

Page `p` of size `n` starts at row `(p - 1) * n + 1`. A fixed-size page holds `n` rows. A growing page
holds up to `p * n`, so growing pages overlap; this matches how the replicas have always been loaded.

Fetching a page avoids a full table sort. One pass over the timestamp column finds a bound for the last
requested row; that bound is pushed down to the scans, and only the rows within it are ranked.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.functions.times import time_bucket_start, time_literal
from trailkeeper.operators.columns import project_core
from trailkeeper.operators.enrich import attach_sql_text
from trailkeeper.operators.ordering import (
    TOP_K_ROWS,
    ascending,
    number_rows,
    rank_newest_first,
)

PAGE_SIZE = 100

# A top-k merges k rows from every partition in a single task. Above this many candidates, which requires a
# very large number of equal or null timestamps, a distributed sort is used instead.
TOP_K_INPUT = 10_000_000

LEGACY_ORDER = ("extended_timestamp", "entryid")
BASE_PAGE_COLUMNS = (
    "audit_type",
    "os_username",
    "event_timestamp",
    "userhost",
    "dbusername",
    "action_name",
)
SUMMARY_COLUMNS = (
    "audit_type",
    "os_username",
    "sessionid",
    "userhost",
    "event_timestamp",
    "action_name",
)

Pages = int | Sequence[int]


class Page(NamedTuple):
    """A page number and the row numbers of its first and last rows."""

    number: int
    first: int
    last: int


def locate_pages(
    pages: Pages, size: int = PAGE_SIZE, fixed_size: bool = True
) -> list[Page]:
    """Return the row range of each distinct page. Raise unless `pages` are positive integers and `size` >= 1."""
    page_numbers = sorted(set(pages)) if isinstance(pages, Sequence) else [pages]
    if not page_numbers or any(
        type(number) is not int or number < 1 for number in page_numbers
    ):
        raise ValueError(f"pages count from 1, got {pages!r}")
    if size < 1:
        raise ValueError(f"a page holds at least one row, got {size}")
    return [
        Page(p, (p - 1) * size + 1, (p if fixed_size else 2 * p - 1) * size)
        for p in page_numbers
    ]


def filter_rank_range(
    rows: DataFrame, first: Column | int, last: Column | int
) -> DataFrame:
    """Return rows whose `rn` is between `first` and `last`, inclusive."""
    return rows.filter(F.col("rn").between(first, last))


def page_legacy(
    legacy: DataFrame, pages: Pages = 1, size: int = PAGE_SIZE
) -> DataFrame:
    """Return fixed-size pages of the legacy trail, oldest first. `rnum` is the global row number."""
    return _paginate_oldest_first(legacy, LEGACY_ORDER, locate_pages(pages, size))


def page_base(base: DataFrame, pages: Pages = 1, size: int = PAGE_SIZE) -> DataFrame:
    """Return fixed-size pages of the base store without SQL text, oldest first."""
    projected = base.select(*BASE_PAGE_COLUMNS)
    return _paginate_oldest_first(
        projected, ("event_timestamp",), locate_pages(pages, size)
    )


def page_detail(trail: DataFrame, pages: Pages = 1, size: int = PAGE_SIZE) -> DataFrame:
    """Return fixed-size pages of the core columns, newest first. `rnum` is the global row number."""
    return _with_global_rnum(page_ranked(trail, pages, size, fixed_size=True))


def page_summary(
    trail: DataFrame, pages: Pages = 1, size: int = PAGE_SIZE
) -> DataFrame:
    """Return a six-column summary of the same rows as `page_detail`."""
    return page_detail(trail, pages, size).select("page_no", *SUMMARY_COLUMNS, "rnum")


def page_ranked(
    trail: DataFrame, pages: Pages = 1, size: int = PAGE_SIZE, fixed_size: bool = False
) -> DataFrame:
    """Return pages of the core columns, growing by default, with newest-first rank `rn` and in-page rank `rnum`."""
    page_ranges = locate_pages(pages, size, fixed_size)
    candidates = _find_rank_candidates(
        trail, "event_timestamp", page_ranges[-1].last, newest=True
    )
    return _assign_pages(
        rank_newest_first(
            project_core(trail).filter(candidates.condition), candidates.limit
        ),
        page_ranges,
    )


def page_enriched(
    trail: DataFrame,
    base: DataFrame,
    pages: Pages = 1,
    size: int = PAGE_SIZE,
    fixed_size: bool = False,
) -> DataFrame:
    """Like `page_ranked`, with `sql_text`. The join runs first, so an event with two matches takes two ranks.

    The join never drops an event, so the bound computed from the trail alone also holds for the joined rows.
    """
    page_ranges = locate_pages(pages, size, fixed_size)
    candidates = _find_rank_candidates(
        trail, "event_timestamp", page_ranges[-1].last, newest=True
    )
    events = attach_sql_text(
        project_core(trail).filter(candidates.condition),
        base.filter(candidates.condition),
    )
    return _assign_pages(rank_newest_first(events, candidates.limit), page_ranges)


def paginate(events: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Assign all events to fixed-size pages, newest first. Once written, file statistics allow pruning on `page_no`."""
    locate_pages(1, size)
    page_no_expr = f"(rn - 1) DIV {size} + 1 AS page_no"
    rnum_expr = f"(rn - 1) % {size} + 1 AS rnum"
    return rank_newest_first(events).selectExpr(page_no_expr, "*", rnum_expr)


def _paginate_oldest_first(
    rows: DataFrame, sort_keys: Sequence[str], page_ranges: Sequence[Page]
) -> DataFrame:
    candidates = _find_rank_candidates(
        rows, sort_keys[0], page_ranges[-1].last, newest=False
    )
    numbered = number_rows(
        rows.filter(candidates.condition),
        ascending(rows.columns, sort_keys),
        "rn",
        candidates.limit,
    )
    return _with_global_rnum(_assign_pages(numbered, page_ranges))


class _RankCandidates(NamedTuple):
    """A filter for the rows to rank, and the top-k `limit` (None if there are too many rows for a top-k)."""

    condition: Column
    limit: int | None


def _find_rank_candidates(
    rows: DataFrame, column: str, max_rank: int, newest: bool
) -> _RankCandidates:
    """Find the minute buckets holding the `max_rank` newest or oldest rows. Null timestamps count as newest."""
    timestamp = F.col(column)
    bucket_bound, order = (
        (F.min(timestamp), F.desc_nulls_first("edge"))
        if newest
        else (F.max(timestamp), F.asc_nulls_last("edge"))
    )
    # `time_bucket_start` would drop null timestamps, so fill them with a placeholder and group them separately.
    minute = time_bucket_start(
        F.coalesce(timestamp, time_literal(date(1970, 1, 1))), timedelta(minutes=1)
    )
    top_buckets = (
        rows.groupBy(minute, timestamp.isNull())
        .agg(bucket_bound.alias("edge"), F.count("*").alias("size"))
        .orderBy(order)
        .limit(min(max_rank, TOP_K_ROWS))
        .withColumn("reached", F.sum("size").over(Window.orderBy(order)))
        .filter(F.col("reached") - F.col("size") < max_rank)
    )
    [[bound, row_count]] = top_buckets.agg(
        F.max_by("edge", "reached"), F.coalesce(F.max("reached"), F.lit(0))
    ).collect()
    if row_count < max_rank or (bound is None and not newest):
        condition = F.lit(True)
    elif newest:
        condition = timestamp.isNull() | (timestamp >= time_literal(bound))
    else:
        condition = timestamp <= time_literal(bound)
    return _RankCandidates(condition, max_rank if row_count <= TOP_K_INPUT else None)


def _assign_pages(ranked: DataFrame, pages: Sequence[Page]) -> DataFrame:
    """Emit each ranked row once per page that contains it, with `page_no` and the in-page row number `rnum`."""
    page_structs = ", ".join(
        f"({page.number}, {page.first}L, {page.last}L)" for page in pages
    )
    exploded = ranked.select(
        F.expr(f"inline(array({page_structs}))").alias("page_no", "_first", "_last"),
        "*",
    )
    page_rows = filter_rank_range(exploded, F.col("_first"), F.col("_last"))
    return page_rows.withColumn("rnum", F.col("rn") - F.col("_first") + 1).drop(
        "_first", "_last"
    )


def _with_global_rnum(pages: DataFrame) -> DataFrame:
    return pages.drop("rnum").withColumnRenamed("rn", "rnum")
