-- Each event's millisecond.
SELECT sessionid, entry_id, event_timestamp, date_trunc('millisecond', event_timestamp) AS event_ms
FROM unified_trail
