SELECT strftime(d, '%Y%m%d') AS anomesdia, max(opened_at) AS ready_at,
    first(table_name ORDER BY opened_at DESC, table_name) AS last_source
FROM (
    SELECT d, table_name, min(ingested_at) AS opened_at
    FROM @dated_rows WHERE table_name <> 'vendas_raw' GROUP BY ALL
)
GROUP BY d
HAVING count(*) = 4
