-- Events on either side and on one side only, by day.
WITH source AS (
    SELECT DISTINCT sessionid, entry_id, event_timestamp FROM unified_trail
), stored AS (
    SELECT DISTINCT sessionid, entry_id, event_timestamp FROM pg_replica
), tagged AS (
    SELECT event_timestamp, 'source' AS kind FROM source
    UNION ALL SELECT event_timestamp, 'stored' FROM stored
    UNION ALL SELECT event_timestamp, 'missing' FROM (FROM source EXCEPT FROM stored)
    UNION ALL SELECT event_timestamp, 'extra' FROM (FROM stored EXCEPT FROM source)
    UNION ALL SELECT event_timestamp, 'row' FROM pg_replica
)
SELECT event_timestamp::DATE AS event_day,
    count(*) FILTER (kind = 'source') AS source_events,
    count(*) FILTER (kind = 'stored') AS stored_events,
    count(*) FILTER (kind = 'missing') AS missing_events,
    count(*) FILTER (kind = 'extra') AS extra_events,
    count(*) FILTER (kind = 'row') - stored_events AS surplus_rows
FROM tagged
GROUP BY event_day
