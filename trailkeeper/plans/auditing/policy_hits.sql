-- Events per audit policy and action.
WITH hits AS (
    SELECT *, unnest(list_distinct([trim(name, ' ') FOR name IN split(unified_audit_policies, ',')])) AS policy_name
    FROM wide_trail
)
SELECT policy_name, action_name, count(*) AS event_count, count(*) FILTER (return_code <> 0) AS failure_count,
    count(DISTINCT dbusername) AS account_count
FROM hits
WHERE policy_name <> ''
GROUP BY ALL
