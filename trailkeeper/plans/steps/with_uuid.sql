-- The rows that get a UUID, without it.
SELECT * EXCLUDE (rn) FROM pg_replica
