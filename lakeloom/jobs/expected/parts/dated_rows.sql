-- One row per source row and day whose partition holds it.
SELECT 'pedidos' AS table_name, d, ingested_at FROM pedidos JOIN @days USING (anomesdia)
UNION ALL SELECT 'vendas_raw', d, ingested_at FROM vendas_raw JOIN @days USING (anomesdia)
UNION ALL SELECT 'logistica', d, ingested_at FROM logistica JOIN @days USING (data)
UNION ALL SELECT 'clickstream', d, ingested_at FROM clickstream JOIN @days USING (year, month, day)
UNION ALL SELECT 'faturamento', d, ingested_at FROM faturamento JOIN @days USING (anomes)
