-- Which table currently reads which other.
SELECT DISTINCT target_table AS src, source_table AS dst
FROM @lagged_sources
WHERE target_table <> source_table
