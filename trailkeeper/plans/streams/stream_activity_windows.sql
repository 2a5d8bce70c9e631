-- Events and failures per action and five minutes.
SELECT time_bucket(INTERVAL 5 MINUTE, event_timestamp_utc) AS window_start, action_name,
    count(*) AS event_count, count(*) FILTER (return_code <> 0) AS failure_count
FROM unified_trail
WHERE event_timestamp_utc IS NOT NULL
GROUP BY ALL
