-- Page 2, if its last row is newer than the replica.
WITH events AS (
    SELECT t.*, nullif(left(b.sql_text, 4000), '') AS sql_text
    FROM unified_trail t LEFT JOIN unified_base b USING (sessionid, event_timestamp)
), page AS (
    SELECT *, row_number() OVER (ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e) AS rn
    FROM events e
    QUALIFY rn BETWEEN 101 AND 300
)
SELECT 2 AS page_no, *, rn - 100 AS rnum
FROM page
WHERE (SELECT date_trunc('millisecond', last(event_timestamp ORDER BY rn)) FROM page)
    > (SELECT date_trunc('millisecond', max(event_timestamp)) FROM pg_replica)
