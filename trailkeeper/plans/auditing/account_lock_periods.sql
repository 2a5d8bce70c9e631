-- Each lock that found its account unlocked, the next unlock, and the logons in between.
WITH changes AS (
    SELECT DISTINCT target_user, event_timestamp_utc AS utc, contains(lowered, 'account unlock') AS unlocks
    FROM (
        SELECT *, translate(sql_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM wide_trail
    )
    WHERE return_code = 0 AND target_user IS NOT NULL AND event_timestamp_utc IS NOT NULL
        AND (contains(lowered, 'account unlock') OR contains(lowered, 'account lock'))
), periods AS (
    SELECT target_user, utc AS locked_at,
        (SELECT min(u.utc) FROM changes u WHERE u.target_user = c.target_user AND u.unlocks AND u.utc >= c.utc)
            AS unlocked_at
    FROM changes c
    QUALIFY NOT unlocks AND lag(unlocks, 1, true) OVER (PARTITION BY target_user ORDER BY utc, unlocks)
)
SELECT *, (
    SELECT count(*) FROM unified_trail
    WHERE action_name = 'LOGON' AND dbusername = target_user
        AND event_timestamp_utc >= locked_at AND event_timestamp_utc < coalesce(unlocked_at, 'infinity')
) AS logon_attempts
FROM periods
