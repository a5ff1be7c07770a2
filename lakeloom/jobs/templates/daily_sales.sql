-- A day's approved sales per category.
SELECT categoria_produto, count(*) AS sale_count, sum(valor_venda) AS total_amount, anomesdia
FROM approved_sales
WHERE anomesdia = '{anomesdia}'
GROUP BY categoria_produto, anomesdia
