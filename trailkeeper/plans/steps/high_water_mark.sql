-- The newest stored time.
SELECT max(event_timestamp) AS high_water_mark FROM pg_replica
