-- Roles held directly or through other roles, by breadth-first search.
WITH RECURSIVE direct AS (
    SELECT target_user AS grantee, role AS role_name
    FROM wide_trail
    WHERE action_name IN ('GRANT', 'REVOKE') AND return_code = 0
        AND target_user IS NOT NULL AND role IS NOT NULL AND event_timestamp_utc IS NOT NULL
    GROUP BY ALL
    HAVING last(action_name ORDER BY event_timestamp_utc, action_name) = 'GRANT'
), held(grantee, role_name, hops) USING KEY (grantee, role_name) AS (
    SELECT *, 1 FROM direct
    UNION ALL
    SELECT DISTINCT h.grantee, d.role_name, h.hops + 1
    FROM held h
    JOIN direct d ON d.grantee = h.role_name
    ANTI JOIN recurring.held known ON known.grantee = h.grantee AND known.role_name = d.role_name
)
SELECT * FROM held WHERE grantee <> role_name
