-- The orders that landed on a day, whichever day they claim to be from.
SELECT pedido_id, cliente_id, valor_total, anomesdia AS source_anomesdia, anomesdia
FROM pedidos
WHERE date(ingested_at) = date('{data}')
