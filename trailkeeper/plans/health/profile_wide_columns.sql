-- Filled, null and distinct values of every column, by audit component.
SELECT component AS audit_type, column_name, count(cell) AS filled_rows, count(*) - count(cell) AS null_rows,
    count(DISTINCT cell) AS distinct_values
FROM (SELECT audit_type AS component, COLUMNS(*)::VARCHAR FROM wide_trail)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (component))))
GROUP BY ALL
