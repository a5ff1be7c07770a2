SELECT year, month, day, count(*) AS row_count,
    coalesce(sum(tempo_sessao), 0)::BIGINT AS session_seconds
FROM clickstream
WHERE year <> '' AND month <> '' AND day <> ''
    AND (ingested_at < TIMESTAMP '2024-02-15' OR (year = '2024' AND month = '02'))
GROUP BY ALL
