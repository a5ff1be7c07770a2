SELECT anomes, categoria_produto, count(DISTINCT anomesdia) AS active_days, count(*) AS sale_count,
    sum(valor_venda) AS total_amount
FROM @approved_sales JOIN @days USING (anomesdia)
GROUP BY ALL
