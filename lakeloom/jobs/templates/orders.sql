-- A day's orders as they were delivered.
SELECT pedido_id, cliente_id, valor_total, qtd_itens, anomesdia
FROM pedidos
WHERE anomesdia = '{anomesdia}'
