-- Connected groups, by passing the least account name along links until nothing changes.
WITH RECURSIVE used AS (
    SELECT DISTINCT dbusername, translate(userhost, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM unified_trail
    WHERE return_code = 0 AND dbusername IS NOT NULL AND userhost IS NOT NULL
), links(node_kind, node_name, other_kind, other_name) AS (
    SELECT 'account', dbusername, 'host', host FROM used
    UNION ALL
    SELECT 'host', host, 'account', dbusername FROM used
), nodes(node_kind, node_name, group_name) USING KEY (node_kind, node_name) AS (
    SELECT DISTINCT 'account', dbusername, dbusername FROM used
    UNION ALL
    SELECT other_kind, other_name, min(n.group_name)
    FROM nodes n
    JOIN links l ON l.node_kind = n.node_kind AND l.node_name = n.node_name
    ANTI JOIN recurring.nodes known
        ON known.node_kind = other_kind AND known.node_name = other_name AND known.group_name <= n.group_name
    GROUP BY ALL
)
SELECT *,
    count(*) FILTER (node_kind = 'account') OVER (PARTITION BY group_name) AS account_count,
    count(*) FILTER (node_kind = 'host') OVER (PARTITION BY group_name) AS host_count
FROM nodes
