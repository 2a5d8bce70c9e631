-- The replica without `rn`.
SELECT * EXCLUDE (rn) FROM pg_replica
