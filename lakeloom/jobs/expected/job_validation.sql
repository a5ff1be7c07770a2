WITH checked AS (
    SELECT *, concat_ws(',',
        if(trim(db, ' ') <> '', NULL, 'missing_db'),
        if(trim(table_name, ' ') <> '', NULL, 'missing_table_name'),
        if(trim(region_name, ' ') <> '', NULL, 'missing_region_name'),
        if(layout <> '', NULL, 'missing_partition_name'),
        if(trim(concat(inline_sql, path_sql_origem), ' ') <> '', NULL, 'missing_sql'),
        if(is_unbounded OR (start_bound IS NOT NULL AND end_bound IS NOT NULL), NULL, 'bad_bounds')
    ) AS problems
    FROM @jobs
)
SELECT job_id, problems = '' AS is_valid, problems, lag AS defasagem,
    coalesce(reprocessamento, false) AS reprocessamento,
    coalesce(range_reprocessamento, 0) AS range_reprocessamento,
    if(upper(log_level) IN ('DEBUG', 'WARNING', 'ERROR', 'CRITICAL'), upper(log_level), 'INFO')
        AS log_level
FROM checked
