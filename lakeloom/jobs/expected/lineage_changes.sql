WITH paired AS (
    SELECT *, lag(sources) OVER in_order AS earlier, lag(run_id) OVER in_order AS previous_run_id
    FROM @runs
    WHERE len(sources) > 0
    WINDOW in_order AS (PARTITION BY target_table ORDER BY start_at, run_id)
)
SELECT run_id, source_table, target_table,
    if(list_contains(sources, source_table), 'added', 'removed') AS change_type, previous_run_id,
    start_at AS changed_at
FROM (SELECT *, unnest(sources || earlier) AS source_table FROM paired)
WHERE list_contains(sources, source_table) <> list_contains(earlier, source_table)
