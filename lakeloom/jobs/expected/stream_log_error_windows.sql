SELECT target_table, date_trunc('hour', event_time) AS window_start, count(*) AS event_count,
    count(*) FILTER (is_error) AS error_count,
    count(DISTINCT run_id) FILTER (is_error) AS affected_runs
FROM @events
WHERE event_time IS NOT NULL
GROUP BY 1, 2
HAVING error_count > 0
