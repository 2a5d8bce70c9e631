-- Missing, cut and rewritten statements, by action.
WITH texts AS (
    SELECT action_name, sql_text, left(sql_text, 4000) AS cut,
        regexp_replace(replace(cut, chr(0), '?'), 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g') AS cleaned
    FROM unified_base
)
SELECT action_name, count(*) AS row_count,
    count(*) FILTER (sql_text IS NULL OR sql_text = '') AS without_text,
    count(*) FILTER (length(sql_text) > 4000) AS cut_rows,
    count(*) FILTER (contains(cut, chr(0))) AS nul_rows,
    count(*) FILTER (length(cleaned) < length(cut)) AS unlock_rows,
    coalesce(sum(length(cut) - length(cleaned)), 0)::BIGINT AS deleted_chars
FROM texts
GROUP BY ALL
