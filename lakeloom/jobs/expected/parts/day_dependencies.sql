-- Each registered day of a target with the registered source day that it depends on.
WITH registered AS (
    SELECT full_name, period, max(registered_at) AS written_at, count(*) AS calls
    FROM @dated_calls WHERE grain = 'day' GROUP BY ALL
)
SELECT target_table, t.period AS target_day, source_table, s.period AS source_day,
    t.written_at AS target_registered_at, s.written_at AS source_registered_at,
    s.calls AS source_calls
FROM @lagged_sources AS e
JOIN registered AS t ON t.full_name = e.target_table
JOIN registered AS s ON s.full_name = e.source_table AND s.period = t.period - e.lag
