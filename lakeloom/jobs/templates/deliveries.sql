-- A day's deliveries as they were reported.
SELECT entrega_id, pedido_id, transportadora, status_entrega, data
FROM logistica
WHERE data = '{data}'
