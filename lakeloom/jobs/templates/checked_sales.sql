-- A day's sales as they were delivered, unless the day has mistyped amounts: then it fails and says how many.
SELECT
    id_transacao,
    id_cliente,
    id_produto,
    CASE
        WHEN offending = 0 THEN valor_venda
        ELSE raise_error(concat('amount out of range\noffending rows: ', offending))
    END AS valor_venda,
    categoria_produto,
    metodo_pagamento,
    status,
    anomesdia
FROM vendas_raw
JOIN (
    SELECT anomesdia, count_if(abs(valor_venda) >= 100000000) AS offending FROM vendas_raw GROUP BY anomesdia
) USING (anomesdia)
WHERE anomesdia = '{anomesdia}'
