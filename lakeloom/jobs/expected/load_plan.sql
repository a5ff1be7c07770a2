WITH jobs AS (FROM @jobs WHERE layout IN ('anomesdia', 'data', 'anomes')),
periods AS (
    SELECT job_id, partition_value, true AS is_unbounded
    FROM @schedule WHERE as_of = DATE '2024-03-01'
    UNION ALL
    SELECT job_id, partition_value, false FROM @backfills
)
SELECT job_id,
    CASE WHEN count(partition_value) = 0 THEN 'NOTHING'
        WHEN count(t.full_name) > 0 THEN 'INCREMENTAL' ELSE 'FIRST_LOAD' END AS load_mode,
    count(partition_value) AS window_size, min(partition_value) AS first_partition,
    max(partition_value) AS last_partition, count(r.partition_spec) AS to_replace
FROM jobs
LEFT JOIN periods USING (job_id, is_unbounded)
LEFT JOIN catalog_tables AS t ON t.full_name = target
LEFT JOIN (SELECT DISTINCT full_name, partition_spec FROM catalog_partitions) AS r
    ON r.full_name = target AND r.partition_spec = layout || '=' || partition_value
GROUP BY job_id
