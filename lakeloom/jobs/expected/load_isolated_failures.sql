-- Error messages are free text, so only their presence is stated.
WITH sales AS (SELECT *, coalesce(abs(valor_venda) < 100000000, true) AS fits FROM vendas_raw),
verdicts AS (
    SELECT anomesdia, EXISTS (FROM sales AS s WHERE s.anomesdia = d.anomesdia AND NOT fits) AS failed
    FROM @days AS d
)
SELECT v.anomesdia, if(failed, 'Failed', 'Success') AS status, count(fits) AS rows_stored,
    coalesce(sum(valor_venda), 0) AS amount_stored, failed AS error_message
FROM verdicts AS v
LEFT JOIN sales AS s ON s.anomesdia = v.anomesdia
    AND (NOT failed OR (fits AND ingested_at < TIMESTAMP '2024-02-01'))
GROUP BY ALL
