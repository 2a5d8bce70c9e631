-- Rows kept and lost by each key-based policy, by day.
WITH judged AS (
    SELECT 'session' AS policy, event_timestamp, sessionid IS NULL
        OR row_number() OVER (PARTITION BY sessionid ORDER BY event_timestamp DESC NULLS FIRST) = 1 AS is_kept
    FROM unified_trail
    UNION ALL
    SELECT 'timestamp', event_timestamp, event_timestamp IS NULL
        OR row_number() OVER (PARTITION BY date_trunc('millisecond', event_timestamp)) = 1
    FROM unified_trail
    UNION ALL
    SELECT 'event_key', event_timestamp, row_number() OVER (PARTITION BY sessionid, entry_id, event_timestamp) = 1
    FROM unified_trail
)
SELECT policy, event_timestamp::DATE AS event_day, count(*) AS offered,
    count(*) FILTER (is_kept) AS kept, count(*) FILTER (NOT is_kept) AS lost
FROM judged
GROUP BY ALL
