-- Every unified event, and the legacy events that it does not repeat.
SELECT 'unified' AS origin, event_timestamp, dbusername, userhost, action_name, entry_id, sessionid, return_code,
    NULL AS obj_name, NULL AS priv_used
FROM unified_trail
UNION ALL
SELECT 'legacy', extended_timestamp, username, userhost, action_name, entryid, NULL, NULL, obj_name, priv_used
FROM legacy_trail l
ANTI JOIN unified_trail t ON t.event_timestamp = l.extended_timestamp
    AND t.dbusername IS NOT DISTINCT FROM l.username
    AND t.userhost IS NOT DISTINCT FROM l.userhost
    AND t.action_name IS NOT DISTINCT FROM l.action_name
    AND t.entry_id IS NOT DISTINCT FROM l.entryid
