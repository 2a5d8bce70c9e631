-- Every statement with U+0000 replaced.
SELECT sessionid, event_timestamp, replace(sql_text, chr(0), '?') AS sql_text FROM unified_base
