-- The distinct stored and newly loaded rows, with their text filled in and the store they belong in.
WITH texts AS (
    SELECT sessionid, event_timestamp, regexp_replace(
        replace(min(left(sql_text, 4000)), chr(0), '?'), 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g'
    ) AS found
    FROM unified_base
    WHERE sql_text <> ''
    GROUP BY ALL
), loaded AS (
    SELECT * EXCLUDE (rnum, rn) FROM pg_replica
    UNION ALL BY NAME
    SELECT t.*
    FROM unified_trail t
    ANTI JOIN pg_replica p ON p.sessionid IS NOT DISTINCT FROM t.sessionid
        AND p.entry_id IS NOT DISTINCT FROM t.entry_id
        AND p.event_timestamp IS NOT DISTINCT FROM t.event_timestamp
    QUALIFY row_number() OVER (PARTITION BY t.sessionid, t.entry_id, t.event_timestamp ORDER BY t.statement_id, t) = 1
)
SELECT DISTINCT loaded.* REPLACE (coalesce(sql_text, found) AS sql_text),
    if(event_timestamp < (SELECT max(event_timestamp)::DATE - 14 FROM loaded), 'archive', 'live') AS tier
FROM loaded LEFT JOIN texts USING (sessionid, event_timestamp)
