SELECT log_level, logger, count(*) AS event_count, count(DISTINCT run_id) AS run_count,
    count(DISTINCT target_table) AS table_count, max(written_at) AS last_written_at
FROM @events
GROUP BY ALL
