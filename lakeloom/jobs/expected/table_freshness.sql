WITH latest AS (
    SELECT full_name, grain, max(period) AS latest_period
    FROM @dated_calls WHERE period BETWEEN DATE '1000-01-01' AND DATE '2024-03-01' GROUP BY ALL
)
SELECT latest.*, date_diff(grain, latest_period, DATE '2024-03-01')::INT AS periods_behind,
    coalesce(lag, 1) AS allowed_lag, periods_behind > allowed_lag AS is_late
FROM latest
LEFT JOIN (SELECT target, max(lag) AS lag FROM @jobs GROUP BY target) ON target = full_name
