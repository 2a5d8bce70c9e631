-- The requests with their 12-hour times.
SELECT *, CASE
    WHEN regexp_full_match(event_time, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d(\.\d{1,9})? [AP]M')
        THEN try_strptime(regexp_replace(event_time, '\.\d+', ''), '%m/%d/%Y %I:%M:%S %p')
END + to_microseconds(rpad(regexp_extract(event_time, '\.(\d+)', 1), 6, '0')::BIGINT) AS parsed_time
FROM lookup_requests
