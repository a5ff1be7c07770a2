WITH requested AS (
    SELECT target, full_name IS NOT NULL AS table_exists, folder,
        coalesce(len(data_columns), 0) AS data_count,
        coalesce(data_columns, []) || coalesce(partition_keys, []) AS declared
    FROM (SELECT DISTINCT target FROM @jobs WHERE is_named)
    LEFT JOIN catalog_tables ON full_name = target
)
SELECT target AS full_name, n::INT AS ordinal, table_exists, declared[n].col_name AS column_name,
    declared[n].col_type AS data_type, nullif(n, 0) > data_count AS is_partition_key, folder
FROM (SELECT *, unnest(generate_series(least(len(declared), 1), len(declared))) AS n FROM requested)
