-- One made-up sale that shows whether integers, decimal scale and accents survive storage.
SELECT
    1001 AS id_transacao,
    50 AS id_produto,
    CAST(249.90 AS DECIMAL(10, 2)) AS valor_venda,
    'Cartão' AS metodo_pagamento,
    '{anomesdia}' AS anomesdia
