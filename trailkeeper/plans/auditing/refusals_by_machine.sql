-- Refused logons by machine and day.
WITH logons AS (
    SELECT translate(userhost, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS userhost,
        event_timestamp_utc::DATE AS utc_day, event_timestamp_utc AS utc, dbusername, return_code
    FROM unified_trail
    WHERE action_name = 'LOGON' AND userhost IS NOT NULL AND dbusername IS NOT NULL AND utc IS NOT NULL
), refusals AS (
    SELECT *, EXISTS (
        SELECT 1 FROM logons s
        WHERE (s.userhost, s.utc_day, s.dbusername) = (f.userhost, f.utc_day, f.dbusername)
            AND s.return_code = 0 AND s.utc > f.utc
    ) AS entered
    FROM logons f
    WHERE return_code <> 0
)
SELECT userhost, utc_day, count(DISTINCT dbusername) AS accounts_tried, count(*) AS failure_count,
    count(DISTINCT dbusername) FILTER (entered) AS accounts_entered, accounts_tried >= 3 AS is_spraying
FROM refusals
GROUP BY ALL
