-- The replica's newest row and its high-water mark.
SELECT *, (SELECT max(event_timestamp) FROM pg_replica) AS high_water_mark
FROM pg_replica e
ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e
LIMIT 1
