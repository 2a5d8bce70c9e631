-- Every event with its SQL text.
SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
