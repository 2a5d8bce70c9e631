-- The appended rows, ranked as one page.
WITH records AS (
    SELECT
        audit_type, sessionid, os_username, userhost, terminal, instance_id, dbid, authentication_type,
        dbusername, client_program_name, entry_id, statement_id, event_timestamp, event_timestamp_utc,
        action_name, return_code, os_process, transaction_id, scn, object_schema, sql_text
    FROM wide_trail
)
SELECT *,
    row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, r) AS rnum,
    rnum AS rn
FROM records r
