-- An export holds exactly the replica.
SELECT * FROM mysql_replica
