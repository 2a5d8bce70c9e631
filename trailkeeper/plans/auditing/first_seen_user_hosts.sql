-- Pairs of account and machine that only the unified trail has.
WITH known AS (
    SELECT dbusername, translate(userhost, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT dbusername, userhost FROM pg_replica UNION SELECT username, userhost FROM legacy_trail)
), used AS (
    SELECT *, translate(userhost, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM unified_trail
    WHERE dbusername IS NOT NULL AND userhost IS NOT NULL
)
SELECT dbusername, host AS userhost, min(event_timestamp) AS first_seen, count(*) AS event_count
FROM used ANTI JOIN known USING (dbusername, host)
GROUP BY ALL
