-- Users and actions without regard to case and accents. This folding covers Latin letters only.
WITH listed AS (
    SELECT 'os_username' AS list_name, os_username AS spelling FROM mysql_replica
    UNION ALL
    SELECT 'action_name', action_name FROM mysql_replica
)
SELECT list_name, min(spelling) AS list_value
FROM listed
GROUP BY list_name, replace(translate(strip_accents(lower(spelling)), 'øłđ', 'old'), 'ß', 'ss')
