-- Every statement cut to 4,000 characters.
SELECT sessionid, event_timestamp, nullif(left(sql_text, 4000), '') AS sql_text FROM unified_base
