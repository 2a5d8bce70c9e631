-- The core columns of the full records.
SELECT
    audit_type, sessionid, os_username, userhost, terminal, instance_id, dbid, authentication_type,
    dbusername, client_program_name, entry_id, statement_id, event_timestamp, event_timestamp_utc,
    action_name, return_code, os_process, transaction_id, scn, object_schema
FROM wide_trail
