-- The appended rows, without their random UUID.
SELECT * EXCLUDE (sql_text, rnum, rn) REPLACE (
    sessionid::VARCHAR AS sessionid, instance_id::VARCHAR AS instance_id, dbid::VARCHAR AS dbid,
    entry_id::VARCHAR AS entry_id, statement_id::VARCHAR AS statement_id, scn::VARCHAR AS scn
), rnum::INTEGER AS rnum, sql_text
FROM pg_replica
WHERE coalesce(length(client_program_name), 0) <= 255 AND 50 >= greatest(
    0, length(audit_type), length(os_username), length(userhost), length(terminal),
    length(authentication_type), length(dbusername), length(action_name), length(os_process),
    length(transaction_id), length(object_schema)
)
