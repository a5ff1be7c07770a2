SELECT DISTINCT cliente_id, anomes
FROM faturamento SEMI JOIN @months USING (anomes)
WHERE status_pagamento = 'ATRASADO'
