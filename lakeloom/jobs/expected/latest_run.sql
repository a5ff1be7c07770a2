SELECT target_table, run_id, execution_id, start_at, end_at,
    coalesce(len(upstream_sources), 0)::INT AS source_count, coalesce(n, 0) AS run_count
FROM (SELECT *, count(*) OVER (PARTITION BY target_table) AS n FROM @runs QUALIFY is_newest)
FULL JOIN (SELECT DISTINCT target AS target_table FROM @jobs WHERE is_named) USING (target_table)
