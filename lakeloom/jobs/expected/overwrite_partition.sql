SELECT pedido_id, cliente_id, valor_total, qtd_itens, nullif(anomesdia, '') AS anomesdia
FROM pedidos
WHERE CASE anomesdia WHEN '20240229' THEN qtd_itens > 1 WHEN '20240228' THEN false ELSE true END
