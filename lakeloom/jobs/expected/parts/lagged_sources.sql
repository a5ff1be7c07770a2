-- The distinct sources and lags of each target's newest run.
SELECT DISTINCT target_table, lower(trim(s.source_table, ' ')) AS source_table,
    coalesce(s.defasagem, 0) AS lag
FROM (SELECT target_table, unnest(upstream_sources) AS s FROM @runs WHERE is_newest)
WHERE s.source_table IS NOT NULL
