-- A day's orders, each with its customer's billing state, its deliveries and its customer's clicks.
-- The joins tie every source to the order's own day, so many days can be evaluated in one pass;
-- the WHERE clause prunes each source by its own partition keys. The ties are null-safe because
-- Spark would derive NOT NULL tests from plain ones, and list every partition's files to apply them.
SELECT
    p.pedido_id,
    p.cliente_id,
    p.valor_total,
    f.status_pagamento,
    l.transportadora,
    l.status_entrega,
    c.pagina_acessada,
    p.anomesdia
FROM pedidos AS p
JOIN logistica AS l
    ON l.pedido_id = p.pedido_id AND replace(l.data, '-', '') <=> p.anomesdia
JOIN faturamento AS f
    ON f.cliente_id = p.cliente_id AND f.anomes <=> left(p.anomesdia, 6)
JOIN clickstream AS c
    ON c.cliente_id = p.cliente_id AND concat(c.year, c.month, c.day) <=> p.anomesdia
WHERE p.anomesdia = '{anomesdia}'
    AND l.data = '{data}'
    AND f.anomes = '{anomes}'
    AND c.year = '{year}' AND c.month = '{month}' AND c.day = '{day}'
