WITH ordered AS (
    SELECT *, row_number() OVER in_order AS place, lead(end_at) OVER in_order AS next_end
    FROM @runs
    WINDOW in_order AS (PARTITION BY target_table ORDER BY start_at, run_id)
),
failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY target_table ORDER BY place) AS stretch
    FROM ordered
    WHERE run_id IN (SELECT run_id FROM @lines WHERE NOT ok)
)
SELECT target_table, first(run_id ORDER BY place) AS first_run_id,
    last(run_id ORDER BY place) AS last_run_id, count(*) AS failed_runs,
    min(start_at) AS started_at, last(next_end ORDER BY place) AS recovered_at
FROM failed
GROUP BY target_table, stretch
