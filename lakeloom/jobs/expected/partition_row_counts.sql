WITH days AS @days
SELECT 'pedidos' AS table_name, 'anomesdia=' || anomesdia AS partition_spec,
    count(ingested_at) AS row_count
FROM days LEFT JOIN pedidos USING (anomesdia) GROUP BY 2
UNION ALL
SELECT 'vendas_raw', 'anomesdia=' || anomesdia, count(ingested_at)
FROM days LEFT JOIN vendas_raw USING (anomesdia) GROUP BY 2
UNION ALL
SELECT 'logistica', 'data=' || data, count(ingested_at)
FROM days LEFT JOIN logistica USING (data) GROUP BY 2
UNION ALL
SELECT 'clickstream', format('year={}/month={}/day={}', year, month, day), count(ingested_at)
FROM days LEFT JOIN clickstream USING (year, month, day) GROUP BY 2
UNION ALL
SELECT 'faturamento', 'anomes=' || anomes, count(ingested_at)
FROM @months LEFT JOIN faturamento USING (anomes) GROUP BY 2
