-- Machines with at least five refused logons in a sliding window of ten minutes.
WITH refusals AS (
    SELECT translate(userhost, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS userhost,
        time_bucket(INTERVAL 5 MINUTE, event_timestamp_utc) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM unified_trail)
    WHERE action_name = 'LOGON' AND return_code <> 0 AND userhost IS NOT NULL AND event_timestamp_utc IS NOT NULL
)
SELECT userhost, window_start, count(*) AS failure_count
FROM refusals
GROUP BY ALL
HAVING failure_count >= 5
