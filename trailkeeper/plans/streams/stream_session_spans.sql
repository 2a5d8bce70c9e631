-- Each session's spans of activity, split at pauses of 30 minutes.
WITH events AS (
    SELECT sessionid, return_code, event_timestamp_utc AS utc,
        coalesce(utc >= lag(utc) OVER (PARTITION BY sessionid ORDER BY utc) + INTERVAL 30 MINUTE, true) AS opens
    FROM unified_trail
    WHERE sessionid IS NOT NULL AND event_timestamp_utc IS NOT NULL
)
SELECT sessionid, min(utc) AS started_at, max(utc) AS ended_at, count(*) AS event_count,
    count(*) FILTER (return_code <> 0) AS failure_count
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY sessionid ORDER BY utc) AS span FROM events)
GROUP BY sessionid, span
