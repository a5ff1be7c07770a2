-- The last run to cover a day is the one five days later, or else the last run of all.
SELECT s.* EXCLUDE (landed_at)
FROM @approved_sales AS s JOIN @days USING (anomesdia)
WHERE d BETWEEN DATE '2024-02-21' AND DATE '2024-02-28'
    AND landed_at < least(d + 5, DATE '2024-03-01')
