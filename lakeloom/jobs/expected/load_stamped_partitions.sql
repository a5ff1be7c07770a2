SELECT pedido_id, cliente_id, valor_total, anomesdia AS source_anomesdia,
    strftime(ingested_at, '%Y%m%d') AS anomesdia
FROM pedidos
WHERE ingested_at::DATE BETWEEN DATE '2023-12-28' AND DATE '2024-03-10'
