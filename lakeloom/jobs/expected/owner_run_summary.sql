SELECT coalesce(nullif(lower(trim(job_owner, ' ')), ''), 'n/a') AS job_owner,
    start_at::DATE AS run_date, count(*) AS run_count, count(*) FILTER (failed) AS failed_runs,
    count(DISTINCT target_table) AS table_count,
    count(DISTINCT target_table) FILTER (failed) AS failed_tables,
    sum(epoch_us(end_at) - epoch_us(start_at)) / 1e6 AS run_seconds,
    coalesce(sum(bytes), 0)::BIGINT AS scanned_bytes
FROM @runs
LEFT JOIN (
    SELECT run_id, bool_or(NOT ok) AS failed, sum(scanned_bytes) AS bytes FROM @lines GROUP BY run_id
) USING (run_id)
GROUP BY 1, 2
