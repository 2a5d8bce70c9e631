-- The mean and greatest surprise of each session's steps.
WITH events AS (
    SELECT DISTINCT sessionid, event_timestamp_utc, entry_id, action_name
    FROM unified_trail
    WHERE sessionid IS NOT NULL AND event_timestamp_utc IS NOT NULL AND action_name IS NOT NULL
), steps AS (
    SELECT sessionid, action_name,
        lag(action_name) OVER (PARTITION BY sessionid ORDER BY event_timestamp_utc, entry_id, action_name) AS previous
    FROM events
    QUALIFY previous IS NOT NULL
), scored AS (
    SELECT sessionid, -ln(
        (count(*) OVER (PARTITION BY previous, action_name) + 1)
        / (count(*) OVER (PARTITION BY previous) + (SELECT count(DISTINCT action_name) FROM events))
    ) AS surprise
    FROM steps
)
SELECT sessionid, count(*) AS transition_count, avg(surprise) AS rarity, max(surprise) AS worst_step
FROM scored
GROUP BY sessionid
