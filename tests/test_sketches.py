"""Check approximate aggregations against exact results, within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import to_multiset, run_sql
from trailkeeper.plans.modelling import jobs


@pytest.fixture(params=["sf0.1", "tangled"])
def folder(request, data_root, tangled_dir):
    return tangled_dir if request.param == "tangled" else str(data_root / request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT event_timestamp::DATE AS d, count(DISTINCT sessionid), count(DISTINCT os_username),
            count(DISTINCT userhost)
        FROM unified_trail WHERE d IS NOT NULL GROUP BY ROLLUP (d)
    """
    exact = {day: counts for day, *counts in to_multiset(run_sql(sql, folder))}
    estimated = {
        day: counts
        for day, *counts in jobs.approx_daily_distincts(spark, folder).collect()
    }
    assert estimated == {
        day: pytest.approx(counts, rel=0.05) for day, counts in exact.items()
    }


def test_quantiles_are_observed_durations_within_rank_tolerance(spark, folder):
    sql = """
        SELECT program, list(length ORDER BY length) AS lengths FROM (
            SELECT client_program_name AS program, sessionid,
                epoch_us(max(event_timestamp_utc)) - epoch_us(min(event_timestamp_utc)) AS length
            FROM unified_trail WHERE sessionid IS NOT NULL AND event_timestamp_utc IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    """
    exact = {row["program"]: row["lengths"] for row in run_sql(sql, folder).to_pylist()}
    for program, count, *estimates in jobs.approx_session_quantiles(
        spark, folder
    ).collect():
        durations = exact.pop(program)
        tolerance = 0.005 * count + 1
        assert count == len(durations)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in durations
            first_rank = bisect_left(durations, estimate) + 1
            last_rank = bisect_right(durations, estimate)
            assert first_rank - tolerance <= quantile * count <= last_rank + tolerance
    assert not exact


def test_frequent_statements_include_heavy_hitters_and_exclude_rare_ones(spark, folder):
    sql = "SELECT left(sql_text, 4000), count(*) FROM unified_base WHERE sql_text <> '' GROUP BY ALL"
    exact = dict(list(to_multiset(run_sql(sql, folder))))
    tolerance = 0.001 * sum(exact.values())
    estimated = dict(jobs.approx_frequent_statements(spark, folder).collect())
    assert estimated.keys() >= {
        text for text, count in exact.items() if count >= 2 * tolerance
    }
    assert all(
        exact[text] >= tolerance >= abs(count - exact[text])
        for text, count in estimated.items()
    )


def test_session_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    sql = """
        SELECT sessionid, count(*), (sessionid::VARCHAR IN (SELECT sessionid FROM mysql_replica)) IS TRUE
        FROM unified_trail WHERE sessionid IS NOT NULL GROUP BY sessionid
    """
    exact = to_multiset(run_sql(sql, folder))
    estimated = to_multiset(jobs.approx_stored_sessions(spark, folder))
    assert sorted(row[:2] for row in estimated.elements()) == sorted(
        row[:2] for row in exact
    )
    errors = estimated - exact
    assert all(maybe_stored for _, _, maybe_stored in errors)
    assert len(errors) <= 0.02 * sum(not stored for _, _, stored in exact) + 3
