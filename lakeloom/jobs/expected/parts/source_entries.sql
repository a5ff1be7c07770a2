-- Every entry of every run's source list.
SELECT run_id, ordinal::INT AS ordinal, s.partition_spec, coalesce(s.defasagem, 0) AS lag_applied
FROM (
    SELECT run_id, unnest(upstream_sources) AS s, generate_subscripts(upstream_sources, 1) AS ordinal
    FROM run_records
)
