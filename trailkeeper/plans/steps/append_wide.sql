-- Full records and legacy events in one archive.
SELECT * FROM wide_trail
UNION ALL BY NAME
SELECT username AS dbusername, userhost, obj_name AS object_name, action_name, priv_used AS system_privilege_used,
    extended_timestamp AS event_timestamp, entryid AS entry_id
FROM legacy_trail
