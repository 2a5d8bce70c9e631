-- The operating-system users in the replica.
SELECT DISTINCT os_username FROM pg_replica
