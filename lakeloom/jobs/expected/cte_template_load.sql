SELECT anomesdia, transportadora, count(*) AS order_count, count(DISTINCT cliente_id) AS customer_count,
    coalesce(sum(qtd_itens), 0)::BIGINT AS item_count, 'logistica,pedidos' AS sources
FROM @days
JOIN (SELECT DISTINCT pedido_id, cliente_id, qtd_itens, anomesdia FROM pedidos) USING (anomesdia)
JOIN (SELECT DISTINCT pedido_id, transportadora, data FROM logistica) USING (pedido_id, data)
GROUP BY 1, 2
