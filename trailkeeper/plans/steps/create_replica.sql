-- A seeded replica holds exactly its seed.
SELECT * FROM mysql_replica
