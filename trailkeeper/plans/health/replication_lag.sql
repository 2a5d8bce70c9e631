-- Both marks and the pending rows of each database and instance.
WITH both_sides AS (
    SELECT dbid, instance_id, event_timestamp AS source_time FROM unified_trail
    UNION ALL BY NAME
    SELECT dbid, instance_id, event_timestamp AS stored_time FROM pg_replica
), marked AS (
    SELECT *, max(stored_time) OVER (PARTITION BY dbid, instance_id) AS replica_mark FROM both_sides
)
SELECT dbid, instance_id, max(source_time) AS source_mark, replica_mark,
    epoch_us(source_mark) - epoch_us(replica_mark) AS lag_micros,
    count(source_time) FILTER (replica_mark IS NULL OR source_time > replica_mark) AS pending_rows
FROM marked
GROUP BY dbid, instance_id, replica_mark
