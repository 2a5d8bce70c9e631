-- The replica after the merge, without the ranks, which are open for inserted rows.
WITH source AS (
    SELECT sessionid, entry_id, event_timestamp, first(t ORDER BY t) AS event
    FROM unified_trail t
    GROUP BY ALL
), stored AS (
    SELECT sessionid, entry_id, event_timestamp, sql_text,
        struct_pack(*COLUMNS(* EXCLUDE (sql_text, rnum, rn))) AS event
    FROM pg_replica
)
SELECT unnest(coalesce(s.event, p.event)), p.sql_text,
    CASE
        WHEN p.event IS NULL THEN 'inserted'
        WHEN s.event IS NULL THEN 'retained'
        WHEN s.event IS NOT DISTINCT FROM p.event THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM stored p
FULL JOIN source s ON s.sessionid IS NOT DISTINCT FROM p.sessionid
    AND s.entry_id IS NOT DISTINCT FROM p.entry_id
    AND s.event_timestamp IS NOT DISTINCT FROM p.event_timestamp
