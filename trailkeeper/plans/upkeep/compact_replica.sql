-- The best-ranked row of each set of copies.
SELECT * EXCLUDE (rnum, rn), first(p.rnum ORDER BY p.rn, p.rnum) AS rnum, min(p.rn) AS rn, count(*) AS copies
FROM pg_replica p
GROUP BY ALL
