WITH declared AS (
    SELECT 'pedidos' AS table_name, row_number() OVER () AS n, * FROM (DESCRIBE pedidos)
    UNION ALL SELECT 'faturamento', row_number() OVER (), * FROM (DESCRIBE faturamento)
    UNION ALL SELECT 'logistica', row_number() OVER (), * FROM (DESCRIBE logistica)
    UNION ALL SELECT 'clickstream', row_number() OVER (), * FROM (DESCRIBE clickstream)
)
SELECT table_name, n::INT AS ordinal, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS data_type,
    column_name IN ('anomesdia', 'anomes', 'data', 'year', 'month', 'day') AS is_partition_key,
    0::BIGINT AS row_count
FROM declared
WHERE column_name <> 'ingested_at'
