-- The users and actions of the replica and the trail together.
WITH events AS (
    SELECT os_username, action_name, event_timestamp, true AS streamed FROM unified_trail
    UNION ALL
    SELECT os_username, action_name, NULL, false FROM pg_replica
)
SELECT list_name, list_value, bool_and(streamed) AS is_new, count(*) FILTER (streamed) AS event_count,
    max(event_timestamp) AS last_seen
FROM events UNPIVOT INCLUDE NULLS (list_value FOR list_name IN (os_username, action_name))
GROUP BY ALL
