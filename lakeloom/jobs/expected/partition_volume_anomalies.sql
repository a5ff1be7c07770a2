WITH counts AS (
    SELECT table_name, d, count(ingested_at) AS row_count
    FROM (SELECT d, unnest(['pedidos', 'logistica', 'clickstream', 'vendas_raw']) AS table_name FROM @days)
    LEFT JOIN @dated_rows USING (table_name, d)
    GROUP BY ALL
),
compared AS (
    SELECT table_name, d AS partition_day, row_count, (
        SELECT median(b.row_count)::BIGINT FROM counts AS b
        WHERE b.table_name = c.table_name AND b.d BETWEEN c.d - 7 AND c.d - 1 HAVING count(*) = 7
    ) AS baseline
    FROM counts AS c
)
SELECT *, CASE WHEN row_count = 0 THEN 'EMPTY' WHEN row_count < baseline / 2 THEN 'LOW'
    WHEN row_count > baseline * 2 THEN 'HIGH' ELSE 'OK' END AS verdict
FROM compared
