-- The refused statements since 1 October 2025.
WITH events AS (
    SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
    FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
)
SELECT sessionid, event_timestamp, dbusername, return_code, sql_text
FROM events
WHERE event_timestamp >= '2025-10-01' AND return_code <> 0 AND sql_text IS NOT NULL
