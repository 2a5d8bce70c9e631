-- The first version of each event among the readable rows of all four origins.
WITH polled AS (
    SELECT to_json(map(names, [cells[list_position(spelled, name)] FOR name IN names])) AS j
    FROM (
        SELECT cells, [
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN column_names
        ] AS spelled, list_distinct(spelled) AS names
        FROM polled_rows
        WHERE len(cells) = len(column_names)
    )
), written AS (
    SELECT 2 AS precedence, j, ' ' AS separator, j->>['rn', 'rnum', 'return_code'] AS more_numbers FROM polled
    UNION ALL
    SELECT 4, j, 'T', []
    FROM (SELECT try_cast(line_text AS JSON) AS j FROM replica_dump)
    WHERE json_type(j) = 'OBJECT' AND (j->>'uuid') IS NOT NULL AND list_bool_and([
        coalesce((j->name)::VARCHAR, 'null') = coalesce(try_cast(j->>name AS INTEGER)::VARCHAR, 'null')
        FOR name IN ['return_code', 'rnum']
    ])
), fields AS (
    SELECT *,
        j->>'audit_type' AS audit_type, j->>'sessionid' AS sessionid, j->>'os_username' AS os_username,
        j->>'userhost' AS userhost, j->>'terminal' AS terminal, j->>'instance_id' AS instance_id,
        j->>'dbid' AS dbid, j->>'authentication_type' AS authentication_type,
        j->>'dbusername' AS dbusername, j->>'client_program_name' AS client_program_name,
        j->>'entry_id' AS entry_id, j->>'statement_id' AS statement_id,
        try_cast(j->>'event_timestamp' AS TIMESTAMP) AS event_timestamp,
        try_cast(j->>'event_timestamp_utc' AS TIMESTAMP) AS event_timestamp_utc,
        j->>'action_name' AS action_name, try_cast(j->>'return_code' AS INTEGER) AS return_code,
        j->>'os_process' AS os_process, j->>'transaction_id' AS transaction_id, j->>'scn' AS scn,
        j->>'object_schema' AS object_schema, j->>'sql_text' AS sql_text
    FROM written
), as_text AS (
    SELECT * EXCLUDE (j, separator)
    FROM fields
    WHERE ((j->>'return_code') IS NULL) = (return_code IS NULL)
        AND (j->>'event_timestamp') IS NOT DISTINCT FROM
            replace(strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), 'T', separator)
        AND (j->>'event_timestamp_utc') IS NOT DISTINCT FROM
            replace(strftime(event_timestamp_utc, '%Y-%m-%dT%H:%M:%S.%f'), 'T', separator)
    UNION ALL BY NAME
    SELECT 3 AS precedence, * EXCLUDE (rnum, uuid) FROM mysql_replica
), copies AS (
    SELECT * REPLACE (
        nullif(regexp_replace(replace(sql_text, chr(0), '?'), 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g'), '')
            AS sql_text
    )
    FROM (
        SELECT 1 AS precedence, * EXCLUDE (rnum, rn) FROM pg_replica
        UNION ALL BY NAME
        SELECT * EXCLUDE (more_numbers) REPLACE (
            try_cast(sessionid AS BIGINT) AS sessionid, try_cast(instance_id AS BIGINT) AS instance_id,
            try_cast(dbid AS BIGINT) AS dbid, try_cast(entry_id AS BIGINT) AS entry_id,
            try_cast(statement_id AS BIGINT) AS statement_id, try_cast(scn AS BIGINT) AS scn
        )
        FROM as_text
        WHERE list_bool_and([
            n IS NULL OR (regexp_full_match(n, '-?[0-9]+') AND try_cast(n AS BIGINT) IS NOT NULL)
            FOR n IN list_concat([sessionid, instance_id, dbid, entry_id, statement_id, scn], more_numbers)
        ])
    )
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY sessionid, entry_id, event_timestamp ORDER BY c) AS place,
        struct_update(c, precedence := 0, sql_text := '') AS content
    FROM copies c
)
SELECT * EXCLUDE (precedence, sql_text, place, content),
    arg_min(sql_text, place) OVER event AS sql_text,
    ['pg', 'polls', 'mysql', 'dump'][precedence] AS origin,
    (count(DISTINCT precedence) OVER event)::INTEGER AS origin_count,
    count(DISTINCT content) OVER event > 1 AS is_disputed
FROM ordered
WINDOW event AS (PARTITION BY sessionid, entry_id, event_timestamp)
QUALIFY place = 1
