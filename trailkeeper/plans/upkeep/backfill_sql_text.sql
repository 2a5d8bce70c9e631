-- The replica with the least matching text wherever it had none.
WITH texts AS (
    SELECT sessionid, event_timestamp, min(left(sql_text, 4000)) AS found
    FROM unified_base
    WHERE sql_text <> ''
    GROUP BY ALL
)
SELECT p.* REPLACE (
    coalesce(
        sql_text, regexp_replace(replace(found, chr(0), '?'), 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g')
    ) AS sql_text
), p.sql_text IS NULL AND found IS NOT NULL AS was_filled
FROM pg_replica p LEFT JOIN texts USING (sessionid, event_timestamp)
