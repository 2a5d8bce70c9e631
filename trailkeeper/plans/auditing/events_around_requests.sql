-- The five events on either side of each request's time, with their least text.
WITH requests AS (
    SELECT *, CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
            THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(event_time, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d(\.\d{1,9})? [AP]M')
            THEN try_strptime(regexp_replace(event_time, '\.\d+', ''), '%m/%d/%Y %I:%M:%S %p')
    END + to_microseconds(rpad(regexp_extract(event_time, '\.(\d+)', 1), 6, '0')::BIGINT) AS parsed_time
    FROM lookup_requests
), events AS (
    SELECT DISTINCT sessionid, event_timestamp, entry_id, action_name, return_code FROM unified_trail
), paired AS (
    SELECT request_id, events.*, event_timestamp >= parsed_time AS follows FROM requests JOIN events USING (sessionid)
), placed AS (
    SELECT *, row_number() OVER (side ORDER BY event_timestamp, entry_id, action_name, return_code)
        - if(follows, 0, count(*) OVER side + 1) AS place
    FROM paired
    WHERE follows IS NOT NULL
    WINDOW side AS (PARTITION BY request_id, follows)
), texts AS (
    SELECT sessionid, event_timestamp, left(min(sql_text), 4000) AS sql_text
    FROM unified_base
    WHERE sql_text <> ''
    GROUP BY ALL
)
SELECT request_id, place::INTEGER AS place, sessionid, event_timestamp, entry_id, action_name, return_code, sql_text
FROM placed LEFT JOIN texts USING (sessionid, event_timestamp)
WHERE abs(place) <= 5
