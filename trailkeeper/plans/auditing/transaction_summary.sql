-- One row per transaction.
SELECT sessionid, transaction_id, count(*) AS event_count,
    count(*) FILTER (return_code = 0 AND action_name IN ('INSERT', 'UPDATE', 'DELETE')) AS write_count,
    count(DISTINCT object_schema) AS schema_count, min(scn) AS first_scn, max(scn) AS last_scn,
    coalesce(max(action_name) FILTER (return_code = 0 AND action_name IN ('COMMIT', 'ROLLBACK')), 'UNKNOWN') AS outcome
FROM (SELECT DISTINCT * FROM unified_trail)
WHERE sessionid IS NOT NULL AND replace(transaction_id, '0', '') <> ''
GROUP BY ALL
