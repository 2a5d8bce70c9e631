-- The four lookups over the replica and the events that a load adds to it.
WITH requests AS (
    SELECT request_id, sessionid, CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
            THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(event_time, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d(\.\d{1,9})? [AP]M')
            THEN try_strptime(regexp_replace(event_time, '\.\d+', ''), '%m/%d/%Y %I:%M:%S %p')
    END + to_microseconds(rpad(regexp_extract(event_time, '\.(\d+)', 1), 6, '0')::BIGINT) AS event_timestamp
    FROM lookup_requests
), texts AS (
    SELECT sessionid, event_timestamp, regexp_replace(
        replace(min(left(sql_text, 4000)), chr(0), '?'), 'UNLOCK[\t-\r\p{Z}\x{FEFF}]+', 'UNLOCK', 'g'
    ) AS sql_text
    FROM unified_base
    WHERE unified_base.sql_text <> ''
    GROUP BY ALL
), missing AS (
    SELECT sessionid, entry_id, event_timestamp FROM unified_trail
    EXCEPT
    SELECT sessionid, entry_id, event_timestamp FROM pg_replica
), stored AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, sql_text) AS place
    FROM (
        SELECT sessionid, entry_id, event_timestamp, sql_text FROM pg_replica
        UNION ALL BY NAME
        SELECT * FROM missing LEFT JOIN texts USING (sessionid, event_timestamp)
    )
), answers AS (
    SELECT 'session' AS lookup_name, request_id, stored.*
    FROM requests JOIN stored USING (sessionid)
    QUALIFY place = min(place) OVER (PARTITION BY request_id)
    UNION ALL BY NAME
    SELECT 'moment' AS lookup_name, request_id, stored.* FROM requests JOIN stored USING (sessionid, event_timestamp)
    UNION ALL BY NAME
    SELECT 'newest' AS lookup_name, * FROM stored WHERE place = 1
    UNION ALL BY NAME
    SELECT 'columns' AS lookup_name, column_name FROM (DESCRIBE pg_replica)
)
SELECT lookup_name, request_id, sessionid, entry_id, event_timestamp, sql_text, column_name FROM answers
