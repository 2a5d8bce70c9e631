-- Every event with its SQL text and its day.
SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text, b.sessionid IS NOT NULL AS matched,
    t.event_timestamp::DATE AS event_day
FROM unified_trail t
LEFT JOIN unified_base b ON b.sessionid = t.sessionid AND b.event_timestamp = t.event_timestamp
