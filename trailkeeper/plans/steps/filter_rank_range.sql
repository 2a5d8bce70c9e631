-- The stored rows with a rank from 1 to 100.
SELECT * FROM pg_replica WHERE rn BETWEEN 1 AND 100
