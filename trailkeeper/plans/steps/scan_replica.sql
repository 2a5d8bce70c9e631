-- The page-appended replica.
SELECT * FROM pg_replica
