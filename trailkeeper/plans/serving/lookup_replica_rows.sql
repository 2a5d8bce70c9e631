-- The newest stored row for each request's session, UUID and time.
WITH requests AS (
    SELECT *, CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
            THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(event_time, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d(\.\d{1,9})? [AP]M')
            THEN try_strptime(regexp_replace(event_time, '\.\d+', ''), '%m/%d/%Y %I:%M:%S %p')
    END + to_microseconds(rpad(regexp_extract(event_time, '\.(\d+)', 1), 6, '0')::BIGINT) AS parsed_time
    FROM lookup_requests
), matches AS (
    SELECT request_id, 'sessionid' AS probe, m.uuid AS stored_uuid, m.event_timestamp AS stored_timestamp
    FROM requests r LEFT JOIN mysql_replica m ON m.sessionid = r.sessionid::VARCHAR
    UNION ALL
    SELECT request_id, 'uuid', m.uuid, m.event_timestamp
    FROM requests r LEFT JOIN mysql_replica m ON m.uuid = r.uuid
    UNION ALL
    SELECT request_id, 'event_timestamp', m.uuid, m.event_timestamp
    FROM requests r LEFT JOIN mysql_replica m ON m.event_timestamp = r.parsed_time
)
SELECT * FROM matches
QUALIFY row_number() OVER (PARTITION BY request_id, probe ORDER BY stored_timestamp DESC NULLS FIRST, stored_uuid) = 1
