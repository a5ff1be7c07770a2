SELECT evento_id, cliente_id, pagina_acessada, tempo_sessao, ingested_at, year, month, day
FROM clickstream
WHERE regexp_full_match(year || '-' || month || '-' || day, '\d{4}-\d\d-\d\d') AND year <> '0000'
    AND try_strptime(year || month || day, '%Y%m%d') IS NOT NULL
