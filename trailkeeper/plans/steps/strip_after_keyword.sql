-- Every statement without the white space after UNLOCK.
SELECT sessionid, event_timestamp, regexp_replace(sql_text, 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g') AS sql_text
FROM unified_base
