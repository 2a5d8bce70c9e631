-- The first valid dump line of each UUID that the replica lacks.
WITH objects AS (
    SELECT line_id, try_cast(line_text AS JSON) AS j FROM replica_dump
), typed AS (
    SELECT line_id,
        j->>'audit_type' AS audit_type, j->>'sessionid' AS sessionid, j->>'os_username' AS os_username,
        j->>'userhost' AS userhost, j->>'terminal' AS terminal, j->>'instance_id' AS instance_id,
        j->>'dbid' AS dbid, j->>'authentication_type' AS authentication_type,
        j->>'dbusername' AS dbusername, j->>'client_program_name' AS client_program_name,
        j->>'entry_id' AS entry_id, j->>'statement_id' AS statement_id,
        try_cast(j->>'event_timestamp' AS TIMESTAMP) AS event_timestamp,
        try_cast(j->>'event_timestamp_utc' AS TIMESTAMP) AS event_timestamp_utc,
        j->>'action_name' AS action_name, try_cast(j->>'return_code' AS INTEGER) AS return_code,
        j->>'os_process' AS os_process, j->>'transaction_id' AS transaction_id, j->>'scn' AS scn,
        j->>'object_schema' AS object_schema, try_cast(j->>'rnum' AS INTEGER) AS rnum, j->>'uuid' AS uuid,
        j->>'sql_text' AS sql_text, j
    FROM objects
    WHERE json_type(j) = 'OBJECT'
)
SELECT * EXCLUDE (j)
FROM typed ANTI JOIN mysql_replica USING (uuid)
WHERE uuid IS NOT NULL
    AND coalesce((j->'return_code')::VARCHAR, 'null') = coalesce(return_code::VARCHAR, 'null')
    AND coalesce((j->'rnum')::VARCHAR, 'null') = coalesce(rnum::VARCHAR, 'null')
    AND (j->>'event_timestamp') IS NOT DISTINCT FROM strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f')
    AND (j->>'event_timestamp_utc') IS NOT DISTINCT FROM strftime(event_timestamp_utc, '%Y-%m-%dT%H:%M:%S.%f')
QUALIFY line_id = min(line_id) OVER (PARTITION BY uuid)
