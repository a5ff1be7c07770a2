-- Reasons are free text, so only their presence is stated.
SELECT statement_no, if(row_count IS NULL, 'FAILED', 'SUCCEEDED') AS status, row_count,
    row_count IS NULL AS reason
FROM (VALUES
    (1, (SELECT count(*) FROM (SELECT DISTINCT cliente_id FROM pedidos))),
    (2, NULL),
    (3, (SELECT count(*) FROM (
        SELECT cliente_id FROM clickstream EXCEPT SELECT cliente_id FROM faturamento))),
    (4, NULL),
    (5, (SELECT count(*) FROM (SELECT 1 FROM logistica GROUP BY pedido_id HAVING count(*) > 1)))
) AS t (statement_no, row_count)
