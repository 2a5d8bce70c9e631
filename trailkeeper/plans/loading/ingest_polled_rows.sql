-- Polled rows as typed events; a bad row keeps only its poll and status.
WITH named AS (
    SELECT *, [
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN column_names
    ] AS names
    FROM polled_rows
), polled AS (
    SELECT poll_id, polled_at, len(cells) IS NOT DISTINCT FROM len(column_names) AS well_shaped,
        cells[list_position(names, 'audit_type')] AS audit_type,
        cells[list_position(names, 'sessionid')] AS sessionid,
        cells[list_position(names, 'os_username')] AS os_username,
        cells[list_position(names, 'userhost')] AS userhost,
        cells[list_position(names, 'terminal')] AS terminal,
        cells[list_position(names, 'instance_id')] AS instance_id,
        cells[list_position(names, 'dbid')] AS dbid,
        cells[list_position(names, 'authentication_type')] AS authentication_type,
        cells[list_position(names, 'dbusername')] AS dbusername,
        cells[list_position(names, 'client_program_name')] AS client_program_name,
        cells[list_position(names, 'entry_id')] AS entry_id,
        cells[list_position(names, 'statement_id')] AS statement_id,
        cells[list_position(names, 'event_timestamp')] AS event_timestamp,
        cells[list_position(names, 'event_timestamp_utc')] AS event_timestamp_utc,
        cells[list_position(names, 'action_name')] AS action_name,
        cells[list_position(names, 'return_code')] AS return_code,
        cells[list_position(names, 'os_process')] AS os_process,
        cells[list_position(names, 'transaction_id')] AS transaction_id,
        cells[list_position(names, 'scn')] AS scn,
        cells[list_position(names, 'object_schema')] AS object_schema,
        cells[list_position(names, 'sql_text')] AS sql_text,
        cells[list_position(names, 'rn')] AS rn,
        cells[list_position(names, 'rnum')] AS rnum
    FROM named
), judged AS (
    SELECT *, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN list_bool_or([
                NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS BIGINT) IS NULL
                FOR n IN [sessionid, instance_id, dbid, entry_id, statement_id, scn, rn, rnum, return_code]
                IF n IS NOT NULL
            ])
            OR (return_code IS NOT NULL AND try_cast(return_code AS INTEGER) IS NULL)
            OR event_timestamp
                IS DISTINCT FROM strftime(try_cast(event_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
            OR event_timestamp_utc
                IS DISTINCT FROM strftime(try_cast(event_timestamp_utc AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
            THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM polled
)
SELECT poll_id, polled_at, status,
    audit_type, sessionid::BIGINT AS sessionid, os_username, userhost, terminal,
    instance_id::BIGINT AS instance_id, dbid::BIGINT AS dbid, authentication_type, dbusername,
    client_program_name, entry_id::BIGINT AS entry_id, statement_id::BIGINT AS statement_id,
    event_timestamp::TIMESTAMP AS event_timestamp, event_timestamp_utc::TIMESTAMP AS event_timestamp_utc,
    action_name, return_code::INTEGER AS return_code, os_process, transaction_id, scn::BIGINT AS scn,
    object_schema, sql_text, rn::BIGINT AS rn, rnum::BIGINT AS rnum
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT poll_id, polled_at, status FROM judged WHERE status <> 'ok'
