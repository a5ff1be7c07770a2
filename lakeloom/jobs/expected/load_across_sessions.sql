SELECT pedido_id, cliente_id, valor_total, qtd_itens, if(anomesdia < '20240210', 2, 3) AS launch_no, anomesdia
FROM pedidos SEMI JOIN @days USING (anomesdia)
WHERE anomesdia >= '20240210' OR ingested_at < TIMESTAMP '2024-02-15'
