-- Lengths of the trail's string columns against the declared ones.
SELECT column_name, CASE column_name WHEN 'client_program_name' THEN 255 ELSE 50 END AS declared_length,
    max(length(cell))::INTEGER AS longest,
    count(*) FILTER (length(cell) > CASE column_name WHEN 'client_program_name' THEN 255 ELSE 50 END) AS too_long,
    count(*) FILTER (cell IS NULL) AS null_rows
FROM unified_trail
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    audit_type, os_username, userhost, terminal, authentication_type, dbusername, client_program_name,
    action_name, os_process, transaction_id, object_schema
))
GROUP BY column_name
