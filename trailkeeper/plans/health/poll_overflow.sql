-- Events beyond 100 per timer window, by day.
WITH windows AS (
    SELECT interval_seconds, utc::DATE AS utc_day, time_bucket(to_seconds(interval_seconds), utc), count(*) AS events
    FROM (SELECT event_timestamp_utc AS utc, unnest([10, 300]) AS interval_seconds FROM unified_trail)
    WHERE utc IS NOT NULL
    GROUP BY ALL
)
SELECT interval_seconds, utc_day, sum(events)::BIGINT AS event_count, max(events) AS peak_events,
    count(*) FILTER (events > 100) AS overflowing_windows, sum(greatest(events - 100, 0))::BIGINT AS missed_events
FROM windows
GROUP BY ALL
