-- The gate applied to one day after another.
WITH RECURSIVE days AS (
    SELECT event_timestamp::DATE AS event_day, count(*) AS offered,
        min(event_timestamp) AS oldest, max(event_timestamp) AS newest,
        row_number() OVER (ORDER BY event_day) AS step
    FROM unified_trail LEFT JOIN unified_base USING (sessionid, event_timestamp)
    WHERE event_timestamp IS NOT NULL
    GROUP BY event_day
), gate AS (
    SELECT 0::BIGINT AS step, false AS passed, max(event_timestamp) AS mark FROM pg_replica
    UNION ALL
    SELECT d.step, mark IS NULL OR date_trunc('millisecond', oldest) > date_trunc('millisecond', mark) AS passes,
        CASE WHEN passes THEN newest ELSE mark END
    FROM gate g JOIN days d ON d.step = g.step + 1
)
SELECT event_day, offered, CASE WHEN passed THEN offered ELSE 0 END AS admitted, mark AS mark_after
FROM days JOIN gate USING (step)
