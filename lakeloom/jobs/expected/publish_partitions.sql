SELECT anomes,
    CASE WHEN anomes = '202403' THEN 'Unregistered'
        WHEN anomes IN ('202311', '202312') THEN 'Updated' ELSE 'Created' END AS status,
    count(ingested_at) FILTER (
        anomes BETWEEN '202311' AND '202402'
        OR (anomes < '202311' AND ingested_at < TIMESTAMP '2023-12-10')
    ) AS visible_rows
FROM @months LEFT JOIN faturamento USING (anomes)
GROUP BY anomes
