-- The trail, newest first.
SELECT * FROM unified_trail e ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e
