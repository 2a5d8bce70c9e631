-- Where and how often each watched term occurs in each statement.
WITH searched AS (
    SELECT *, translate(sql_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        unnest(['payroll.', 'drop table', 'unlock', '9999']) AS term
    FROM unified_base
)
SELECT sessionid, event_timestamp, dbusername, action_name, term, instr(lowered, term)::INTEGER AS first_position,
    (len(split(lowered, term)) - 1)::INTEGER AS occurrences
FROM searched
WHERE contains(lowered, term)
