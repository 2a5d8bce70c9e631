-- The first polled row of each session that the replica lacks, and all without a session.
WITH named AS (
    SELECT *, [
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN column_names
    ] AS names
    FROM polled_rows
    WHERE len(cells) = len(column_names)
), polled AS (
    SELECT poll_id, polled_at,
        cells[list_position(names, 'sessionid')] AS sessionid,
        cells[list_position(names, 'event_timestamp')] AS event_timestamp,
        cells[list_position(names, 'entry_id')] AS entry_id,
        cells[list_position(names, 'os_username')] AS os_username,
        cells[list_position(names, 'action_name')] AS action_name
    FROM named
)
SELECT * FROM polled ANTI JOIN mysql_replica USING (sessionid)
QUALIFY sessionid IS NULL OR 1 = row_number() OVER (
    PARTITION BY sessionid
    ORDER BY polled_at, poll_id, event_timestamp DESC NULLS FIRST, entry_id, os_username, action_name
)
