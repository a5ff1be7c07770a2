SELECT run_id, target_table, reported_lines, count(*) AS error_count,
    first(message ORDER BY ordinal) AS first_message
FROM @events
JOIN (SELECT run_id, count(*) AS reported_lines FROM @lines GROUP BY run_id HAVING bool_and(ok))
    USING (run_id)
WHERE is_error
GROUP BY ALL
