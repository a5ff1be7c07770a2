-- The Markdown is free in layout, so only its presence is stated.
SELECT run_id, if(bool_or(NOT ok), 'FINISHED_WITH_ERRORS', 'SUCCESS') AS global_status,
    coalesce(list(partition_value ORDER BY seq) FILTER (ok AND partition_value IS NOT NULL), [])
        AS loaded_partitions,
    coalesce(list(concat(coalesce(partition_value, 'job'), ': ', error_message) ORDER BY seq)
        FILTER (NOT ok), []) AS errors,
    true AS report
FROM run_records LEFT JOIN @lines USING (run_id)
GROUP BY run_id
