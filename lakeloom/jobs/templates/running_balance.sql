-- Each customer's balance: that of the day before, read from this very table, plus the day's approved sales.
WITH approved AS (
    SELECT id_transacao, id_cliente, valor_venda, categoria_produto
    FROM vendas_raw
    WHERE anomesdia = '{anomesdia}' AND status = 'APROVADA'
),
-- The first CTE is staged for all days at once. Copies are dropped apart from it, so a task holds one day at most.
sales AS (
    SELECT DISTINCT id_transacao, id_cliente, valor_venda, categoria_produto FROM approved
),
movements AS (
    SELECT id_cliente, valor_venda AS today, valor_venda AS amount FROM sales
    UNION ALL
    SELECT id_cliente, NULL, balance
    FROM balances
    WHERE anomesdia = date_format(date_sub(to_date('{data}'), 1), 'yyyyMMdd')
)
SELECT
    id_cliente,
    coalesce(sum(today), 0) AS day_amount,
    coalesce(sum(amount), 0) AS balance,
    '{anomesdia}' AS anomesdia
FROM movements
GROUP BY id_cliente
