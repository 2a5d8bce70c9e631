-- The 100 newest replica rows of each user and action.
SELECT *, row_number() OVER (
    PARTITION BY os_username, action_name
    ORDER BY event_timestamp DESC NULLS FIRST, sessionid, entry_id, statement_id, e
)::INTEGER AS place
FROM pg_replica e
QUALIFY place <= 100
