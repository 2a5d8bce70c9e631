-- The trail with its newest-first ranks.
SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
FROM unified_trail e
