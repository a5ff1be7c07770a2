-- Sizes depend on how files are encoded, so only the rows are stated.
SELECT anomesdia, count(viewed) AS row_count
FROM @days
LEFT JOIN (SELECT DISTINCT year, month, day, cliente_id, pagina_acessada, true AS viewed FROM clickstream)
    USING (year, month, day)
GROUP BY 1
