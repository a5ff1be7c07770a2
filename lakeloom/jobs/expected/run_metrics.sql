SELECT run_id, target_table, count(*) FILTER (ok) AS success_count,
    count(*) FILTER (NOT ok) AS failed_count, count(ok) AS partitions_processed,
    coalesce(round(sum(try_cast(elapsed_sec AS DECIMAL(28, 9))), 2), 0)::DOUBLE AS total_duration_sec,
    (epoch_us(end_at) - epoch_us(start_at)) / 1e6 AS wall_seconds
FROM @runs LEFT JOIN @lines USING (run_id)
GROUP BY ALL
