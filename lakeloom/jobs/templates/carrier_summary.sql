-- What each carrier took on of a day's orders, on that same day. The first CTE hides the table that it
-- reads. The join ties the two dates together, so many days can be evaluated in one pass.
WITH pedidos AS (
    SELECT DISTINCT pedido_id, cliente_id, qtd_itens, anomesdia
    FROM pedidos
    WHERE anomesdia = '{anomesdia}'
),
shipped AS (
    SELECT p.*, l.transportadora
    FROM pedidos AS p
    JOIN (SELECT DISTINCT pedido_id, transportadora, data FROM logistica WHERE data = '{data}') AS l
        ON l.pedido_id = p.pedido_id AND replace(l.data, '-', '') <=> p.anomesdia
),
per_carrier AS (
    SELECT
        anomesdia,
        transportadora,
        count(*) AS order_count,
        count(DISTINCT cliente_id) AS customer_count,
        coalesce(sum(qtd_itens), 0) AS item_count
    FROM shipped
    GROUP BY anomesdia, transportadora
)
SELECT * FROM per_carrier
