-- The events of 21 October 2025, newest first.
WITH events AS (
    SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
    FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
    FROM events e
    WHERE event_timestamp::DATE = DATE '2025-10-21'
)
SELECT * FROM ranked
