-- Each event's day.
SELECT sessionid, entry_id, event_timestamp, event_timestamp::DATE AS event_day FROM unified_trail
