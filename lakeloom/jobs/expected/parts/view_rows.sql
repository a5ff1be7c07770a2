-- The customer view, with the moment at which the last of each row's four parts landed.
SELECT p.pedido_id, p.cliente_id, p.valor_total, f.status_pagamento, l.transportadora,
    l.status_entrega, c.pagina_acessada, p.anomesdia,
    greatest(p.ingested_at, f.ingested_at, l.ingested_at, c.ingested_at) AS complete_at
FROM @days AS d
JOIN pedidos AS p ON p.anomesdia = d.anomesdia
JOIN faturamento AS f ON f.cliente_id = p.cliente_id AND f.anomes = d.anomes
JOIN logistica AS l ON l.pedido_id = p.pedido_id AND l.data = d.data
JOIN clickstream AS c
    ON c.cliente_id = p.cliente_id AND c.year = d.year AND c.month = d.month AND c.day = d.day
