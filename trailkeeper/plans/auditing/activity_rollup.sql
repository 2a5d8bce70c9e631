-- Events, failures and sessions with subtotals.
SELECT (3 - bit_count(grouping(event_day, os_username, action_name)))::INTEGER AS depth,
    event_day, os_username, action_name, count(*) AS event_count,
    count(*) FILTER (return_code <> 0) AS failure_count, count(DISTINCT sessionid) AS session_count
FROM (SELECT *, event_timestamp::DATE AS event_day FROM unified_trail)
GROUP BY ROLLUP (event_day, os_username, action_name)
