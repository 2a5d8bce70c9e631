-- The users table after the load, without the ids, whose assignment is open.
SELECT username, email, created_at, false AS is_new FROM app_users
UNION ALL
SELECT username, email, coalesce(created_at, TIMESTAMP '2025-11-01'), true
FROM new_users
WHERE length(username) <= 255 AND length(email) <= 255
