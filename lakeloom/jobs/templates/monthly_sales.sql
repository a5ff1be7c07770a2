-- A month's sales per category, from the daily summary.
SELECT
    categoria_produto,
    count(*) AS active_days,
    sum(sale_count) AS sale_count,
    CAST(sum(total_amount) AS DECIMAL(38, 2)) AS total_amount,
    '{anomes}' AS anomes
FROM daily_sales
WHERE anomesdia LIKE '{anomes}%'
GROUP BY categoria_produto
