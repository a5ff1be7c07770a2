WITH keys (table_name, parts, shape) AS (
    SELECT 'pedidos', [anomesdia], '\d{8}' FROM pedidos
    UNION ALL SELECT 'vendas_raw', [anomesdia], '\d{8}' FROM vendas_raw
    UNION ALL SELECT 'faturamento', [anomes], '\d{6}' FROM faturamento
    UNION ALL SELECT 'logistica', [data], '\d{4}-\d\d-\d\d' FROM logistica
    UNION ALL SELECT 'clickstream', [year, month, day], '\d{4}/\d\d/\d\d' FROM clickstream
),
written AS (SELECT * REPLACE ([coalesce(p, '') FOR p IN parts] AS parts) FROM keys),
texts AS (SELECT *, array_to_string(parts, '/') AS key_text FROM written)
SELECT table_name, key_text,
    CASE WHEN list_contains(parts, '') THEN 'missing'
        WHEN NOT regexp_full_match(key_text, shape) THEN 'malformed'
        WHEN key_text LIKE '0000%' OR try_strptime(
            left(regexp_replace(key_text, '\D', '', 'g') || '01', 8), '%Y%m%d'
        ) IS NULL THEN 'impossible' END AS reason,
    count(*) AS row_count
FROM texts
WHERE reason IS NOT NULL
GROUP BY ALL
