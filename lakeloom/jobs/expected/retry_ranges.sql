WITH dated AS (
    SELECT *, if(length(partition_value) = 6, 'month', 'day') AS grain,
        try_strptime(left(replace(partition_value, '-', '') || '01', 8), '%Y%m%d') AS period
    FROM @runs JOIN @lines USING (run_id)
    WHERE regexp_full_match(partition_value, '[1-9]\d{3}(\d\d|\d{4}|-\d\d-\d\d)')
),
failed AS (
    SELECT target_table, grain, period, date_diff(
        grain, lag(period) OVER (PARTITION BY target_table, grain ORDER BY period), period
    ) IS DISTINCT FROM 1 AS begins
    FROM dated
    WHERE period IS NOT NULL
    GROUP BY target_table, grain, period
    HAVING NOT last(ok ORDER BY start_at, run_id, seq)
)
SELECT target_table, grain, strftime(min(period), '%Y%m%d') AS dt_ini,
    strftime(max(period), '%Y%m%d') AS dt_fim, count(*) AS periods
FROM (
    SELECT *, sum(begins::INT) OVER (PARTITION BY target_table, grain ORDER BY period) AS stretch
    FROM failed
)
GROUP BY target_table, grain, stretch
