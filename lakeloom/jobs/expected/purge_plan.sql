WITH plans AS (
    SELECT job_id, nullif(rtrim(folder, '/'), '') || '/' AS table_prefix,
        DATE '2024-03-01' - lag * step AS d,
        table_prefix || layout || '=' || format(form, year(d), month(d), day(d)) || '/'
            AS partition_prefix
    FROM @jobs JOIN catalog_tables ON full_name = target
    WHERE layout IN ('anomesdia', 'data', 'anomes')
)
SELECT job_id, table_prefix IS NULL AS refused, partition_prefix,
    count(*) FILTER (starts_with(object_key, partition_prefix)) AS partition_objects,
    coalesce(sum(size_bytes) FILTER (starts_with(object_key, partition_prefix)), 0)::BIGINT
        AS partition_bytes,
    count(object_key) AS table_objects, coalesce(sum(size_bytes), 0)::BIGINT AS table_bytes
FROM plans LEFT JOIN store_objects ON starts_with(object_key, table_prefix)
GROUP BY job_id, table_prefix, partition_prefix
