-- The events of 21 October 2025.
SELECT * FROM unified_trail WHERE event_timestamp::DATE = '2025-10-21'
