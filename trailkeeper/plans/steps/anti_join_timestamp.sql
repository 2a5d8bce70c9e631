-- The events of milliseconds that are not stored.
SELECT * FROM unified_trail t
ANTI JOIN mysql_replica m ON date_trunc('millisecond', m.event_timestamp) = date_trunc('millisecond', t.event_timestamp)
