WITH runs AS @runs
SELECT r.run_id, r.target_table, r.start_at, count(*) AS active_runs, max(e.end_at) AS busy_until
FROM runs AS r
JOIN runs AS e ON e.target_table = r.target_table AND e.end_at > r.start_at
    AND (e.start_at, e.run_id) < (r.start_at, r.run_id)
GROUP BY ALL
