-- Every replica row with the store it belongs in.
SELECT *, CASE
    WHEN event_timestamp < (SELECT max(event_timestamp)::DATE - 14 FROM pg_replica) THEN 'archive'
    ELSE 'live'
END AS tier
FROM pg_replica
