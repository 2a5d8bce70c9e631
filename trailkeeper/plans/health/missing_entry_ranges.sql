-- Gaps between neighbouring entry numbers, and the replica's entries inside them.
WITH gaps AS (
    SELECT sessionid, lag(entry_id) OVER (PARTITION BY sessionid ORDER BY entry_id) AS below, entry_id AS above
    FROM (SELECT DISTINCT sessionid, entry_id FROM unified_trail WHERE sessionid IS NOT NULL AND entry_id IS NOT NULL)
    QUALIFY above > below + 1
)
SELECT g.sessionid, below + 1 AS first_missing, above - 1 AS last_missing, count(DISTINCT entry_id) AS recoverable
FROM gaps g LEFT JOIN pg_replica p ON p.sessionid = g.sessionid AND entry_id > below AND entry_id < above
GROUP BY ALL
