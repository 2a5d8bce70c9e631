-- The events of sessions that are not stored.
SELECT * FROM unified_trail t ANTI JOIN mysql_replica m ON m.sessionid = t.sessionid::VARCHAR
