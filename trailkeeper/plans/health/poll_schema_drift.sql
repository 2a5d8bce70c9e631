-- When each fetched column name was seen, and whether the dictionary has it.
WITH named AS (
    SELECT poll_id, polled_at,
        translate(unnest(column_names), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name
    FROM polled_rows
), listed AS (
    SELECT translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM column_dictionary
    WHERE table_name = 'UNIFIED_AUDIT_TRAIL'
)
SELECT column_name, count(DISTINCT poll_id) AS polls_with,
    (SELECT count(DISTINCT poll_id) FROM polled_rows) - polls_with AS polls_without,
    min(polled_at) AS first_seen, max(polled_at) AS last_seen, column_name IN (FROM listed) AS in_dictionary
FROM named
WHERE column_name IS NOT NULL
GROUP BY column_name
