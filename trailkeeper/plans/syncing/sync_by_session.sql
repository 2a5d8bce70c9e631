-- The first fitting row of each session that the replica lacks, without its random UUID.
WITH events AS (
    SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
    FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
    FROM events e
), fitting AS (
    SELECT * FROM ranked
    WHERE coalesce(length(client_program_name), 0) <= 255 AND 50 >= greatest(
        0, length(audit_type), length(os_username), length(userhost), length(terminal),
        length(authentication_type), length(dbusername), length(action_name), length(os_process),
        length(transaction_id), length(object_schema)
    )
)
SELECT * EXCLUDE (sql_text, rn) REPLACE (
    sessionid::VARCHAR AS sessionid, instance_id::VARCHAR AS instance_id, dbid::VARCHAR AS dbid,
    entry_id::VARCHAR AS entry_id, statement_id::VARCHAR AS statement_id, scn::VARCHAR AS scn
), rn::INTEGER AS rnum, sql_text
FROM fitting f
ANTI JOIN mysql_replica m ON m.sessionid::VARCHAR = f.sessionid::VARCHAR
QUALIFY f.sessionid::VARCHAR IS NULL
    OR rn = min(rn) OVER (PARTITION BY f.sessionid::VARCHAR)
