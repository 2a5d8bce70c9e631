-- The gate applied to one poll after another.
WITH RECURSIVE named AS (
    SELECT *, [
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN column_names
    ] AS names
    FROM polled_rows
    WHERE len(cells) = len(column_names)
), polled AS (
    SELECT poll_id, polled_at,
        cells[list_position(names, 'event_timestamp')] AS event_timestamp
    FROM named
), polls AS (
    SELECT polled_at, poll_id, count(*) AS row_count,
        date_trunc('millisecond', min(event_timestamp::TIMESTAMP)) AS oldest,
        date_trunc('millisecond', max(event_timestamp::TIMESTAMP)) AS newest,
        row_number() OVER (ORDER BY polled_at, poll_id) AS step
    FROM polled
    WHERE event_timestamp = strftime(try_cast(event_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
    GROUP BY polled_at, poll_id
), gate AS (
    SELECT 0::BIGINT AS step, false AS admitted, date_trunc('millisecond', max(event_timestamp)) AS mark_after
    FROM pg_replica
    UNION ALL
    SELECT p.step, coalesce(oldest > mark_after, false), CASE WHEN oldest > mark_after THEN newest ELSE mark_after END
    FROM gate g JOIN polls p ON p.step = g.step + 1
)
SELECT * EXCLUDE (step) FROM polls JOIN gate USING (step)
