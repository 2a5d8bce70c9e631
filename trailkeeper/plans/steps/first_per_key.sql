-- The best-ranked event of each session, and all without a session.
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
    FROM unified_trail e
)
SELECT * FROM ranked QUALIFY sessionid IS NULL OR rn = min(rn) OVER (PARTITION BY sessionid)
