SELECT run_id, execution_id, target_table, partition_name, job_owner, start_at, end_at,
    coalesce([s.source_table FOR s IN upstream_sources], []) AS source_tables,
    coalesce(good, 0) AS success_count, coalesce(bad, 0) AS failed_count
FROM run_records
LEFT JOIN (
    SELECT run_id, count(*) FILTER (ok) AS good, count(*) FILTER (NOT ok) AS bad
    FROM @lines GROUP BY run_id
) USING (run_id)
