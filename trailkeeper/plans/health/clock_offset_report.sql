-- Offsets of local time from UTC, by instance and day.
WITH offsets AS (
    SELECT instance_id, event_timestamp_utc::DATE AS utc_day,
        floor((epoch_us(event_timestamp) - epoch_us(event_timestamp_utc)) / 60e6)::BIGINT AS offset_minutes,
        count(*) AS event_count, min(event_timestamp_utc) AS first_utc, max(event_timestamp_utc) AS last_utc
    FROM unified_trail
    WHERE event_timestamp IS NOT NULL AND event_timestamp_utc IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY instance_id, utc_day ORDER BY event_count DESC, offset_minutes) = 1 AS is_usual
FROM offsets
