-- Events that follow at least 14 days without an event of their account.
SELECT dbusername, lag(event_timestamp) OVER (PARTITION BY dbusername ORDER BY event_timestamp) AS last_active_at,
    event_timestamp AS woke_at, (woke_at::DATE - last_active_at::DATE - 1)::INTEGER AS idle_days
FROM (SELECT dbusername, event_timestamp FROM unified_trail UNION SELECT username, extended_timestamp FROM legacy_trail)
WHERE dbusername IS NOT NULL
QUALIFY idle_days >= 14
