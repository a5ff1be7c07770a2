SELECT DISTINCT 1001 AS id_transacao, 50 AS id_produto, 249.90::DECIMAL(10, 2) AS valor_venda,
    'Cartão' AS metodo_pagamento, anomesdia
FROM vendas_raw
WHERE regexp_full_match(anomesdia, '\d{8}') AND year(try_strptime(anomesdia, '%Y%m%d')) >= 1900
