SELECT target_table, partition_value, count(*) AS attempts, count(*) FILTER (NOT ok) AS failures,
    last(run_id ORDER BY start_at, run_id, seq) AS last_run_id,
    NOT last(ok ORDER BY start_at, run_id, seq) AS needs_retry,
    max(start_at) FILTER (ok) AS last_success_at
FROM @runs JOIN @lines USING (run_id)
WHERE partition_value IS NOT NULL
GROUP BY ALL
