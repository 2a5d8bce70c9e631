-- Stored values that no source row of the same event has.
WITH source AS (
    FROM (
        SELECT sessionid, entry_id, event_timestamp, COLUMNS(* EXCLUDE (sessionid, entry_id, event_timestamp))::VARCHAR
        FROM unified_trail
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sessionid, entry_id, event_timestamp))))
), stored AS (
    FROM (
        SELECT sessionid, entry_id, event_timestamp, COLUMNS(* EXCLUDE (sessionid, entry_id, event_timestamp))::VARCHAR
        FROM pg_replica
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sessionid, entry_id, event_timestamp))))
)
SELECT sessionid, entry_id, event_timestamp, column_name, count(*) AS altered_rows
FROM stored p
SEMI JOIN source k ON k.sessionid IS NOT DISTINCT FROM p.sessionid
    AND k.entry_id IS NOT DISTINCT FROM p.entry_id
    AND k.event_timestamp IS NOT DISTINCT FROM p.event_timestamp
    AND k.column_name IS NOT DISTINCT FROM p.column_name
ANTI JOIN source s ON s IS NOT DISTINCT FROM p
GROUP BY ALL
