SELECT * EXCLUDE (source_calls)
FROM @day_dependencies
WHERE source_registered_at > target_registered_at
