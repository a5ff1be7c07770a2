WITH stored AS (
    SELECT folder, count(*) AS n, sum(size_bytes)::BIGINT AS bytes FROM @data_files GROUP BY folder
),
registered AS @partition_folders
SELECT r.*,
    CASE WHEN t.full_name IS NULL THEN 'unknown_table'
        WHEN (r.folder = rtrim(t.folder, '/') || '/' || partition_spec) IS NOT TRUE THEN 'misplaced'
        WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS finding,
    coalesce(n, 0) AS file_count, coalesce(bytes, 0) AS total_bytes
FROM registered AS r
LEFT JOIN catalog_tables AS t ON t.full_name = r.full_name
LEFT JOIN stored AS s ON s.folder = r.folder
UNION ALL
SELECT NULL, NULL, folder, 'unregistered', n, bytes
FROM stored ANTI JOIN registered USING (folder)
WHERE regexp_matches(folder, '=[^/]*$')
