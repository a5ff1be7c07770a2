-- The days that the sources cover, in every partition layout.
SELECT d::DATE AS d, strftime(d, '%Y%m%d') AS anomesdia, strftime(d, '%Y%m') AS anomes,
    strftime(d, '%Y-%m-%d') AS data, strftime(d, '%Y') AS year, strftime(d, '%m') AS month,
    strftime(d, '%d') AS day
FROM generate_series(DATE '2023-12-28', DATE '2024-03-01', INTERVAL 1 DAY) AS t (d)
