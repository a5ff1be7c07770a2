SELECT entrega_id, pedido_id, transportadora, status_entrega, nullif(data, '') AS data
FROM logistica
