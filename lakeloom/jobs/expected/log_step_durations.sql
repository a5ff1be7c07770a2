SELECT target_table, coalesce(module_name, '') AS module_name, count(*) AS step_count,
    sum(greatest(took, 0))::BIGINT AS total_seconds, max(greatest(took, 0)) AS max_seconds
FROM (
    SELECT *, date_diff(
        'second', event_time, lead(event_time) OVER (PARTITION BY run_id ORDER BY ordinal)
    ) AS took
    FROM @events
    WHERE event_time IS NOT NULL
)
WHERE took IS NOT NULL
GROUP BY 1, 2
