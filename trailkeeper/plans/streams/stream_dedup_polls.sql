-- One row per polled event.
WITH named AS (
    SELECT *, [
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN column_names
    ] AS names
    FROM polled_rows
    WHERE len(cells) = len(column_names)
), polled AS (
    SELECT poll_id, polled_at,
        cells[list_position(names, 'sessionid')] AS sessionid,
        cells[list_position(names, 'entry_id')] AS entry_id,
        cells[list_position(names, 'event_timestamp')] AS event_timestamp
    FROM named
)
SELECT sessionid, entry_id, event_timestamp, count(*) AS deliveries,
    min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM polled
GROUP BY ALL
