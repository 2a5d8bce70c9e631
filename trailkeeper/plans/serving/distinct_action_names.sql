-- The actions in the replica.
SELECT DISTINCT action_name FROM pg_replica
