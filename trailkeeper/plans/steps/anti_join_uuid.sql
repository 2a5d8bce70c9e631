-- The requests whose UUID is not stored.
SELECT * FROM lookup_requests ANTI JOIN mysql_replica USING (uuid)
