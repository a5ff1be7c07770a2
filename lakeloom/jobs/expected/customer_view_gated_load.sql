WITH landed AS (
    SELECT d, list(DISTINCT table_name) AS names
    FROM @dated_rows WHERE ingested_at < d + INTERVAL 27 HOUR GROUP BY d
),
loaded AS (
    SELECT d, count(*) AS n
    FROM @view_rows JOIN @days USING (anomesdia) WHERE complete_at < d + INTERVAL 27 HOUR GROUP BY d
),
verdicts AS (
    SELECT anomesdia, n,
        [s FOR s IN ['clickstream', 'faturamento', 'logistica', 'pedidos']
            IF NOT list_contains(coalesce(names, []), s)] AS missing
    FROM @days LEFT JOIN landed USING (d) LEFT JOIN loaded USING (d)
)
SELECT anomesdia, if(len(missing) = 0, 'APPROVED', 'BLOCKED') AS status,
    coalesce(array_to_string(missing, ','), '') AS missing_sources, coalesce(n, 0) AS rows_loaded
FROM verdicts
