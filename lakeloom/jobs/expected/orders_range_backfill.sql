SELECT * EXCLUDE (ingested_at)
FROM pedidos SEMI JOIN @days USING (anomesdia)
WHERE anomesdia >= '20240101' OR ingested_at < TIMESTAMP '2024-01-02'
