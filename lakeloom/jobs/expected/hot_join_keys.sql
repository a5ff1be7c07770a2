WITH keys (table_name, key_value) AS (
    SELECT 'pedidos', cliente_id FROM pedidos
    UNION ALL SELECT 'faturamento', cliente_id FROM faturamento
    UNION ALL SELECT 'clickstream', cliente_id FROM clickstream
    UNION ALL SELECT 'logistica', pedido_id FROM logistica
)
SELECT table_name, key_value, count(*) AS approx_rows,
    (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS keyed_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
QUALIFY approx_rows * 100 >= keyed_rows
