-- A day's approved sales, without the copies that redelivery creates.
SELECT DISTINCT id_transacao, id_cliente, valor_venda, categoria_produto, anomesdia
FROM vendas_raw
WHERE anomesdia = '{anomesdia}' AND status = 'APROVADA'
