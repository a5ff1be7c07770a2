-- The months that billing covers.
SELECT strftime(m, '%Y%m') AS anomes
FROM generate_series(DATE '2023-03-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS t (m)
