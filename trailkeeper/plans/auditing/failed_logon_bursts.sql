-- Runs of at least five refused logons, at most five minutes apart.
WITH logons AS (
    SELECT dbusername, userhost, return_code, event_timestamp_utc AS utc
    FROM (SELECT DISTINCT * FROM unified_trail)
    WHERE action_name = 'LOGON' AND dbusername IS NOT NULL AND event_timestamp_utc IS NOT NULL
), failures AS (
    SELECT *, coalesce(utc > lag(utc) OVER (PARTITION BY dbusername ORDER BY utc) + INTERVAL 5 MINUTE, true) AS opens
    FROM logons
    WHERE return_code <> 0
), bursts AS (
    SELECT dbusername, min(utc) AS started_at, max(utc) AS ended_at, count(*) AS failure_count,
        count(DISTINCT userhost) AS host_count
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY dbusername ORDER BY utc) AS burst FROM failures)
    GROUP BY dbusername, burst
)
SELECT *, EXISTS (
    SELECT 1 FROM logons l
    WHERE l.dbusername = b.dbusername AND return_code = 0 AND utc > ended_at AND utc <= ended_at + INTERVAL 5 MINUTE
) AS then_succeeded
FROM bursts b
WHERE failure_count >= 5
