-- The requests with their 24-hour times.
SELECT *, CASE
    WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
        THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S')
END + to_microseconds(rpad(regexp_extract(event_time, '\.(\d+)', 1), 6, '0')::BIGINT) AS parsed_time
FROM lookup_requests
