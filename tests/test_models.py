"""Validate models on holdout data, against brute-force results, or on synthetic cases."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    at,
    to_multiset,
    measure_baseline_shuffle_bytes,
    column,
    make_event,
    frame,
    run_sql,
    measure_shuffle_bytes,
)
from trailkeeper.layouts import LEGACY, TRAIL
from trailkeeper.models import clusters, failures, forecast, rarity
from trailkeeper.plans.modelling import jobs


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_failure_model_outperforms_per_action_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = """
        SELECT action_name, avg((return_code <> 0)::INTEGER) FROM unified_trail
        WHERE event_timestamp < '2025-10-22' AND return_code IS NOT NULL GROUP BY ALL
    """
    failure_rates = dict(list(to_multiset(run_sql(sql, data_dir))))
    scored = jobs.predict_failed_events(spark, data_dir).toArrow().to_pandas()
    holdout_sql = "FROM unified_trail WHERE event_timestamp >= '2025-10-22' AND return_code IS NOT NULL"
    assert len(scored) == run_sql(holdout_sql, data_dir).num_rows
    baseline = scored.action_name.map(lambda action: failure_rates.get(action, 0))
    assert (
        area_under_roc(scored.failed, scored.probability)
        > area_under_roc(scored.failed, baseline) + 0.02
    )
    assert scored.probability.mean() == pytest.approx(scored.failed.mean(), rel=0.15)


def test_failure_model_scores_null_and_unseen_categories(spark):
    outcomes = [("DROP", 1)] * 200 + [(None, 0)] * 200 + [("DROP", None)] * 500
    train_df = frame(
        spark,
        TRAIL,
        [{"action_name": action, "return_code": code} for action, code in outcomes],
    )
    test_df = frame(
        spark, TRAIL, [{"action_name": action} for action in ("DROP", None, "NEW")]
    )
    scored = failures.score_failures(test_df, failures.train_failure_model(train_df))
    probabilities = dict(scored.select("action_name", "probability").collect())
    assert (
        0
        < probabilities[None]
        < 0.1
        < probabilities["NEW"]
        < 0.9
        < probabilities["DROP"]
        < 1
    )


def test_accounts_are_assigned_to_nearest_centroid(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    events = (
        run_sql("SELECT dbusername, action_name FROM unified_trail", data_dir)
        .to_pandas()
        .dropna()
    )
    profiles = pd.crosstab(events.dbusername, events.action_name, normalize="index")
    assignments = (
        jobs.cluster_accounts_by_actions(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("dbusername")
        .sort_index()
    )
    centroids = profiles.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(assignments.cluster_no) == list(distances.argmin(axis=1))
    assert list(assignments.distance) == pytest.approx(
        list(distances.min(axis=1)), abs=1e-9
    )
    assert assignments.event_count.sum() == len(events)


@pytest.mark.parametrize(
    "selects, groups",
    [([0, 0, 0], 1), ([1, 1, 1, 3, 9], 3), ([0, 500, 501, 502, 503], 5)],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, selects, groups):
    events = [
        {"dbusername": f"U{n}", "action_name": action}
        for n, count in enumerate(selects)
        for action in ["LOGON", None] + ["SELECT"] * count
    ]
    accounts = clusters.cluster_accounts(frame(spark, TRAIL, events)).accounts
    assert set(column(accounts, "cluster_no")) == set(range(groups))
    assert column(accounts, "distance") == pytest.approx([0] * len(selects), abs=1e-9)


def test_clustering_finds_small_cluster_among_thousands_of_accounts(spark):
    # Four large clusters with low within-cluster variance, plus three outlier accounts.
    typical_events = spark.range(5000 * 20).selectExpr(
        "concat('U', id % 5000) AS dbusername",
        "IF(pmod(hash(id), 200) = 0, 'LOGON', concat('WORK ', id % 4)) AS action_name",
    )
    outlier_events = spark.range(3).selectExpr("concat('X', id)", "'DROP USER'")
    accounts = clusters.cluster_accounts(
        typical_events.union(outlier_events), attempts=3
    ).accounts
    assert sorted(to_multiset(accounts, "cluster_no").values()) == [
        3,
        1250,
        1250,
        1250,
        1250,
    ]


def test_clustering_iterations_do_not_shuffle_accounts(spark):
    trail = spark.range(200_000).selectExpr(
        "concat('U', id DIV 10) AS dbusername",
        "concat(id DIV 10 % 2, ' WORK ', pmod(hash(id), 12)) AS action_name",
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: clusters.cluster_accounts(trail, groups=2).accounts.toArrow()
    )
    assert shuffle_bytes < 8 * measure_baseline_shuffle_bytes(trail)


def test_forecast_trains_on_full_history(spark):
    start = datetime(2025, 10, 24)
    daily_events = [
        make_event(1, start - timedelta(days=days))
        for days in range(29, 99)
        for _ in range(4)
    ]
    trail = frame(spark, TRAIL, daily_events + [make_event(1, datetime(1970, 1, 1, 5))])
    assert to_multiset(forecast.forecast_hourly_volume(trail, start), "forecast") == {
        (4.0,): 7,
        (0.0,): 161,
    }


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    hourly_counts = to_multiset(
        run_sql(
            "SELECT date_trunc('hour', event_timestamp_utc) FROM unified_trail",
            data_dir,
        )
    )
    predictions = jobs.forecast_hourly_volume(spark, data_dir).collect()
    assert [row.actual for row in predictions] == [
        hourly_counts[(row.hour_start,)] for row in predictions
    ]
    naive_error = sum(
        abs(row.actual - hourly_counts[(row.hour_start - forecast.WEEK,)])
        for row in predictions
    )
    assert sum(abs(row.actual - row.forecast) for row in predictions) < naive_error


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    start = datetime(2025, 10, 24)
    weekly_events = [
        make_event(1, start - timedelta(weeks=weeks))
        for weeks in (1, 2, 3)
        for _ in range(6)
    ]
    trail = frame(
        spark,
        TRAIL,
        weekly_events + [make_event(1, start)] * 99 + [make_event(1, None)],
    )
    assert to_multiset(
        forecast.forecast_hourly_volume(trail, start), "actual", "forecast"
    ) == {(99, 6.0): 1, (0, 0.0): 167}


def test_day_deviating_from_account_history_ranks_first(spark):
    def make_daily_events(account, day, hour=0, host=None):
        attributes = {
            "dbusername": account,
            "userhost": host or f"ws-{account}",
            "action_name": "SELECT",
        }
        return [
            make_event(
                1, at(n, days=day, hours=hour), object_schema="STOCK", **attributes
            )
            for n in range(12)
        ]

    typical_events = [
        row
        for account in "ABCD"
        for day in range(8)
        for row in make_daily_events(account, day)
    ]
    # The legacy trail establishes nighttime activity as the baseline for account N.
    night_shift = [
        row for day in range(-9, 1) for row in make_daily_events("N", day, hour=-9)
    ]
    legacy = [
        row | {"username": "N", "extended_timestamp": row["event_timestamp"]}
        for row in night_shift
    ]
    incomplete_events = [make_event(None, None, dbusername="A"), make_event(None, at())]
    trail = (
        typical_events
        + night_shift[-12:]
        + make_daily_events("A", 8, hour=-9, host="outside")
        + make_daily_events("B", 8, hour=-9)
        + incomplete_events
    )

    scored = rarity.detect_unusual_account_days(
        frame(spark, TRAIL, trail), frame(spark, LEGACY, legacy)
    )
    first, second, *others = scored.orderBy("day_rank").collect()
    assert (first.dbusername, first.event_day, first.main_value) == (
        "A",
        at(days=8).date(),
        "outside",
    )
    assert (second.dbusername, second.main_facet, second.main_value) == (
        "B",
        "hour",
        "3",
    )
    assert second.score > 1.2 * others[0].score
    assert {day.event_count for day in others} == {12}


def test_migration_from_legacy_trail_does_not_increase_anomaly_scores(spark):
    def make_account_timestamps(day_offsets):
        return [
            (account, at(n, days=day))
            for account in "ABCD"
            for day in day_offsets
            for n in range(12)
        ]

    legacy = [
        dict(username=name, extended_timestamp=timestamp, obj_name=f"T{name}")
        for name, timestamp in make_account_timestamps(range(-9, 0))
    ]
    trail = [
        make_event(1, timestamp, dbusername=name, object_schema=f"S{name}")
        for name, timestamp in make_account_timestamps(range(9))
    ]
    scored = rarity.detect_unusual_account_days(
        frame(spark, TRAIL, trail), frame(spark, LEGACY, legacy)
    )
    scores = [
        row.score
        for row in scored.where("dbusername = 'A'").orderBy("event_day").collect()
    ]
    assert scores[9] <= scores[8] and max(scores[9:]) <= max(scores[:9]) + 1e-6
