WITH daily AS (
    SELECT id_cliente, anomesdia, sum(valor_venda) AS amount
    FROM @approved_sales SEMI JOIN @days USING (anomesdia)
    WHERE anomesdia >= '20240220' OR landed_at < TIMESTAMP '2024-02-27'
    GROUP BY ALL
)
SELECT id_cliente,
    coalesce(sum(amount) FILTER (daily.anomesdia = days.anomesdia), 0)::DECIMAL(38, 2) AS day_amount,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS balance, days.anomesdia
FROM @days AS days JOIN daily ON daily.anomesdia <= days.anomesdia
GROUP BY id_cliente, days.anomesdia
