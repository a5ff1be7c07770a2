-- The distinct report lines.
SELECT DISTINCT *, status IN ('Success', 'First Load') AS ok FROM partition_results
