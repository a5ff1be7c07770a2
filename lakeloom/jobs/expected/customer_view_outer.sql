SELECT p.pedido_id, p.cliente_id, p.valor_total, f.status_pagamento, l.transportadora,
    l.status_entrega, c.pagina_acessada, p.anomesdia, f.cliente_id IS NOT NULL AS has_billing,
    l.pedido_id IS NOT NULL AS has_delivery, c.cliente_id IS NOT NULL AS has_click
FROM @days AS d
JOIN pedidos AS p ON p.anomesdia = d.anomesdia
LEFT JOIN faturamento AS f ON f.cliente_id = p.cliente_id AND f.anomes = d.anomes
LEFT JOIN logistica AS l ON l.pedido_id = p.pedido_id AND l.data = d.data
LEFT JOIN clickstream AS c
    ON c.cliente_id = p.cliente_id AND c.year = d.year AND c.month = d.month AND c.day = d.day
