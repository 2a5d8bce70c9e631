-- Sessions started and open at once, by instance and hour.
WITH spans AS (
    SELECT instance_id, sessionid, min(event_timestamp_utc) AS started_at, max(event_timestamp_utc) AS ended_at
    FROM unified_trail
    WHERE instance_id IS NOT NULL AND sessionid IS NOT NULL AND event_timestamp_utc IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT s.instance_id, s.sessionid, s.started_at, count(*) AS open_sessions
    FROM spans s JOIN spans o ON o.instance_id = s.instance_id AND s.started_at BETWEEN o.started_at AND o.ended_at
    GROUP BY ALL
)
SELECT instance_id, date_trunc('hour', started_at) AS hour_start, count(*) AS started, max(open_sessions) AS peak_open
FROM starts
GROUP BY ALL
