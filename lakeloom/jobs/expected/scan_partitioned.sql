SELECT evento_id, cliente_id, pagina_acessada AS pagina, tempo_sessao, year, month,
    nullif(day, '') AS day
FROM clickstream
WHERE year = '2024' AND month = '02' AND pagina_acessada = '/carrinho'
