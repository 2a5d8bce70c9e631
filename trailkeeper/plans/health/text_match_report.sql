-- Matches per event and texts without an event, by day.
WITH counted AS (
    SELECT event_timestamp, (
        SELECT count(*) FROM unified_base b WHERE b.sessionid = t.sessionid AND b.event_timestamp = t.event_timestamp
    ) AS matches
    FROM unified_trail t
    UNION ALL
    SELECT event_timestamp, NULL FROM unified_base ANTI JOIN unified_trail USING (sessionid, event_timestamp)
)
SELECT event_timestamp::DATE AS event_day,
    count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS matched_many,
    coalesce(sum(matches), 0)::BIGINT + unmatched AS joined_rows,
    count(*) FILTER (matches IS NULL) AS orphan_texts
FROM counted
GROUP BY event_day
