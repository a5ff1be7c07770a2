-- A month's billing states, corrections included.
SELECT cliente_id, status_pagamento, score_fraude, anomes
FROM faturamento
WHERE anomes = '{anomes}'
