-- One row per session.
WITH events AS (
    SELECT *, epoch_us(event_timestamp_utc)
        - epoch_us(lag(event_timestamp_utc) OVER (PARTITION BY sessionid ORDER BY event_timestamp_utc)) AS pause
    FROM (SELECT DISTINCT * FROM unified_trail WHERE sessionid IS NOT NULL)
)
SELECT sessionid, min(dbusername) AS dbusername, count(*) AS event_count,
    count(*) FILTER (return_code <> 0) AS failure_count,
    min(event_timestamp_utc) AS started_at, max(event_timestamp_utc) AS ended_at,
    nullif(max(pause), 0) AS longest_idle_micros, count(DISTINCT action_name) AS action_count,
    count(*) FILTER (action_name = 'LOGOFF') > 0 AS logged_off
FROM events
GROUP BY sessionid
