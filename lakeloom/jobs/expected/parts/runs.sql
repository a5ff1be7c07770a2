-- Run records with clean targets, their distinct sources, and whether each is its target's newest.
SELECT * REPLACE (lower(trim(target_table, ' ')) AS target_table),
    list_distinct([lower(trim(s.source_table, ' ')) FOR s IN upstream_sources]) AS sources,
    row_number() OVER (
        PARTITION BY lower(trim(target_table, ' ')) ORDER BY start_at DESC, run_id DESC
    ) = 1 AS is_newest
FROM run_records
