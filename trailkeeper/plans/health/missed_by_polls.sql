-- Source events and their deliveries, for the days of polling and any others with deliveries.
WITH named AS (
    SELECT *, [
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN column_names
    ] AS names
    FROM polled_rows
    WHERE len(cells) = len(column_names)
), polled AS (
    SELECT polled_at,
        try_cast(regexp_extract(cells[list_position(names, 'sessionid')], '^-?[0-9]+$') AS BIGINT) AS sessionid,
        try_cast(regexp_extract(cells[list_position(names, 'entry_id')], '^-?[0-9]+$') AS BIGINT) AS entry_id,
        try_cast(regexp_extract(cells[list_position(names, 'event_timestamp')], '^.{10} .{15}$') AS TIMESTAMP)
            AS event_timestamp
    FROM named
), events AS (
    SELECT t.sessionid, t.entry_id, t.event_timestamp, count(polled_at) AS times_polled,
        epoch_us(min(polled_at)) - epoch_us(min(utc)) AS wait
    FROM (
        SELECT sessionid, entry_id, event_timestamp, min(event_timestamp_utc) AS utc FROM unified_trail GROUP BY ALL
    ) t
    LEFT JOIN polled p ON p.sessionid IS NOT DISTINCT FROM t.sessionid
        AND p.entry_id IS NOT DISTINCT FROM t.entry_id
        AND p.event_timestamp IS NOT DISTINCT FROM t.event_timestamp
    GROUP BY ALL
)
SELECT event_timestamp::DATE AS event_day, count(*) AS source_events,
    count(*) FILTER (times_polled = 0) AS missed_events, sum(times_polled)::BIGINT AS deliveries,
    max(wait) AS longest_wait_micros
FROM events
GROUP BY ALL
HAVING deliveries > 0 OR min(event_timestamp)::DATE
    BETWEEN (SELECT min(polled_at)::DATE FROM polled_rows) AND (SELECT max(polled_at)::DATE FROM polled_rows)
