SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY delay_days)
    / sum(row_count) OVER (PARTITION BY table_name) AS cumulative_share
FROM (
    SELECT table_name, (ingested_at::DATE - d)::INT AS delay_days, count(*) AS row_count,
        count(DISTINCT d) AS partition_count
    FROM @dated_rows
    WHERE table_name <> 'faturamento'
    GROUP BY ALL
)
