SELECT id_transacao, id_cliente, valor_venda::DECIMAL(18, 2) AS valor_venda, status, anomesdia
FROM vendas_raw SEMI JOIN @days USING (anomesdia)
