-- The distinct approved sales, each with the moment at which its first copy landed.
SELECT id_transacao, id_cliente, valor_venda, categoria_produto, anomesdia,
    min(ingested_at) AS landed_at
FROM vendas_raw
WHERE status = 'APROVADA'
GROUP BY ALL
