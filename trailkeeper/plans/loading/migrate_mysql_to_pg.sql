-- One converted row for each event of the key-checked replica that the typed one lacks.
WITH converted AS (
    SELECT * REPLACE (
        try_cast(sessionid AS BIGINT) AS sessionid, try_cast(instance_id AS BIGINT) AS instance_id,
        try_cast(dbid AS BIGINT) AS dbid, try_cast(entry_id AS BIGINT) AS entry_id,
        try_cast(statement_id AS BIGINT) AS statement_id, try_cast(scn AS BIGINT) AS scn
    )
    FROM mysql_replica
    WHERE list_bool_and([
        n IS NULL OR (regexp_full_match(n, '-?[0-9]+') AND try_cast(n AS BIGINT) IS NOT NULL)
        FOR n IN [sessionid, instance_id, dbid, entry_id, statement_id, scn]
    ])
)
SELECT * EXCLUDE (rnum, uuid, sql_text),
    regexp_replace(replace(sql_text, chr(0), '?'), 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g') AS sql_text,
    rnum::BIGINT AS rnum, rnum::BIGINT AS rn, uuid
FROM converted c
ANTI JOIN pg_replica p ON p.sessionid IS NOT DISTINCT FROM c.sessionid
    AND p.entry_id IS NOT DISTINCT FROM c.entry_id
    AND p.event_timestamp IS NOT DISTINCT FROM c.event_timestamp
QUALIFY uuid = min(uuid) OVER (PARTITION BY sessionid, entry_id, event_timestamp)
