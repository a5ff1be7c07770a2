-- The wording of the SQL and of the error is free, so only what follows from them is stated.
SELECT anomesdia, if(n IS NULL, 'Success', 'Failed') AS status, n AS offending_rows
FROM @days
LEFT JOIN (SELECT anomesdia, count(*) AS n FROM vendas_raw WHERE abs(valor_venda) >= 100000000 GROUP BY 1)
    USING (anomesdia)
