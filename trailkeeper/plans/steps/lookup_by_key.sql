-- The newest row of the session with the most rows.
SELECT * FROM mysql_replica e
WHERE sessionid = (SELECT sessionid FROM mysql_replica GROUP BY 1 ORDER BY count(sessionid) DESC, 1 LIMIT 1)
ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e
LIMIT 1
