-- Each day's rows as a digest of the sums of their own digests.
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (
            epoch_us(event_timestamp) AS event_timestamp, epoch_us(event_timestamp_utc) AS event_timestamp_utc
        ) FROM pg_replica
    )
), hashed AS (
    SELECT make_timestamp(event_timestamp::BIGINT)::DATE AS event_day,
        sha256(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN [*COLUMNS(*)]], '')) AS row_digest
    FROM texts
), pieces AS (
    SELECT event_day, [('0x' || substr(row_digest, start, 15))::BIGINT FOR start IN [1, 16, 31, 46]] AS p FROM hashed
)
SELECT event_day, count(*) AS row_count, sha256(concat_ws(' ', sum(p[1]), sum(p[2]), sum(p[3]), sum(p[4]))) AS digest
FROM pieces
GROUP BY event_day
