-- Grants whose next change is a revoke within a day.
SELECT target_user AS grantee, role AS role_name,
    lag(event_timestamp_utc) OVER changes AS granted_at, event_timestamp_utc AS revoked_at
FROM wide_trail
WHERE action_name IN ('GRANT', 'REVOKE') AND return_code = 0 AND target_user IS NOT NULL AND role IS NOT NULL
WINDOW changes AS (PARTITION BY target_user, role ORDER BY event_timestamp_utc, action_name)
QUALIFY action_name = 'REVOKE' AND lag(action_name) OVER changes = 'GRANT'
    AND revoked_at <= granted_at + INTERVAL 1 DAY
