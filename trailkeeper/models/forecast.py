"""Week-ahead forecasting of hourly audit volume."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.times import time_bucket_start, time_literal
from trailkeeper.workspace import create_small_dataframe

HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)

Season = Callable[[datetime, datetime], bool]

# Seasonality rules select which past hours, at the same time of day, predict a target hour. Ties go to the first rule.
SEASONS: dict[str, Season] = {
    "working day or weekend": lambda past, target: (past.weekday() < 5)
    == (target.weekday() < 5),
    "same weekday": lambda past, target: past.weekday() == target.weekday(),
    "one week earlier": lambda past, target: target - past == WEEK,
}


def forecast_hourly_volume(
    trail: DataFrame, start: datetime, half_life: timedelta = 8 * WEEK
) -> DataFrame:
    """Return `actual` and `forecast` event counts for the 168 UTC hours from `start`, forecasting from earlier data.

    Each forecast is the weighted median of comparable past hours, with weights decaying exponentially by
    `half_life`. Comparable hours are selected by the rule in `SEASONS` with the lowest backtest error on the latest
    week of history. Hours without events count as zero, but entirely empty weeks are treated as missing data.
    Only the hourly counts are collected to the driver.
    """
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"a forecast starts on the hour, got {start}")
    time = F.col("event_timestamp_utc")
    counts = dict(
        trail.filter(time < time_literal(start + WEEK))
        .groupBy(time_bucket_start(time, HOUR))
        .count()
        .collect()
    )
    weeks = sorted(
        {start + (hour - start) // WEEK * WEEK for hour in counts if hour < start}
    )
    first_hour = min(counts, default=start)
    history = {
        hour: counts.get(hour, 0)
        for week in weeks
        for hour in _hours_in_week(week)
        if hour >= first_hour
    }

    def compute_backtest_error(season: Season) -> float:
        backtest = _forecast_week(history, max(weeks, default=start), season, half_life)
        return sum(
            abs(forecast - history[hour])
            for hour, forecast in backtest.items()
            if hour in history
        )

    forecasts = _forecast_week(
        history, start, min(SEASONS.values(), key=compute_backtest_error), half_life
    )
    rows = [
        (hour, counts.get(hour, 0), forecast) for hour, forecast in forecasts.items()
    ]
    return create_small_dataframe(
        trail.sparkSession,
        rows,
        "hour_start timestamp_ntz, actual long, forecast double",
    )


def _forecast_week(
    counts: Mapping[datetime, int],
    start: datetime,
    season: Season,
    half_life: timedelta,
) -> dict[datetime, float]:
    forecasts = {}
    for target in _hours_in_week(start):
        same_time_of_day = [
            hour for hour in counts if hour < start and hour.hour == target.hour
        ]
        comparable = [
            hour for hour in same_time_of_day if season(hour, target)
        ] or same_time_of_day
        weighted_counts = [
            (counts[hour], 0.5 ** ((comparable[-1] - hour) / half_life))
            for hour in comparable
        ]
        forecasts[target] = (
            _weighted_median(weighted_counts) if weighted_counts else 0.0
        )
    return forecasts


def _weighted_median(weighted_values: Sequence[tuple[int, float]]) -> float:
    values, weights = np.array(sorted(weighted_values)).T
    return float(np.interp(weights.sum() / 2, np.cumsum(weights) - weights / 2, values))


def _hours_in_week(week_start: datetime) -> list[datetime]:
    return [week_start + index * HOUR for index in range(WEEK // HOUR)]
