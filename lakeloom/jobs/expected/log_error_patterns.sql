SELECT log_level, coalesce(logger, '') AS logger,
    regexp_replace(split_part(coalesce(message, ''), chr(10), 1), '\d+', '#', 'g') AS pattern,
    count(*) AS event_count, count(DISTINCT run_id) AS run_count,
    count(DISTINCT target_table) AS table_count, max(written_at) AS last_written_at
FROM @events
WHERE is_error
GROUP BY 1, 2, 3
