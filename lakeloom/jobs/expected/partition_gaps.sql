SELECT full_name, grain, (period + step)::DATE AS gap_start, (following - step)::DATE AS gap_end,
    date_diff(grain, period, following) - 1 AS missing_periods
FROM (
    SELECT *, ('1 ' || grain)::INTERVAL AS step,
        lead(period) OVER (PARTITION BY full_name, grain ORDER BY period) AS following
    FROM @dated_calls
    WHERE year(period) >= 1000
)
WHERE missing_periods > 0
