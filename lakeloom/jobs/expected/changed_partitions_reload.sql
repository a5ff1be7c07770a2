WITH sales AS @approved_sales
SELECT anomesdia,
    EXISTS (FROM vendas_raw AS v
        WHERE v.anomesdia = d.anomesdia AND ingested_at >= TIMESTAMP '2024-02-20') AS reloaded,
    (SELECT count(*) FROM sales AS s
        WHERE s.anomesdia = d.anomesdia AND landed_at < TIMESTAMP '2024-02-20') AS rows_before,
    (SELECT count(*) FROM sales AS s WHERE s.anomesdia = d.anomesdia) AS rows_after
FROM @days AS d
