-- The statements at each request's session and time.
WITH requests AS (
    SELECT *, CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
            THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(event_time, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d(\.\d{1,9})? [AP]M')
            THEN try_strptime(regexp_replace(event_time, '\.\d+', ''), '%m/%d/%Y %I:%M:%S %p')
    END + to_microseconds(rpad(regexp_extract(event_time, '\.(\d+)', 1), 6, '0')::BIGINT) AS parsed_time
    FROM lookup_requests
)
SELECT request_id, os_user, b.sessionid, event_timestamp, nullif(left(sql_text, 4000), '') AS sql_text
FROM requests r JOIN unified_base b ON b.sessionid = r.sessionid AND b.event_timestamp = r.parsed_time
