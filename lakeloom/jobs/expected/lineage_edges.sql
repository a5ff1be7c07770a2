SELECT target_table, source_table, count(*) AS run_count, min(start_at) AS first_seen,
    max(start_at) AS last_seen, bool_or(is_newest) AS is_current
FROM (SELECT *, unnest(sources) AS source_table FROM @runs)
GROUP BY ALL
