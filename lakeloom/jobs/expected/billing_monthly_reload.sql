SELECT * EXCLUDE (ingested_at)
FROM faturamento SEMI JOIN @months USING (anomes)
WHERE ingested_at < CASE
    WHEN anomes <= '202310' THEN TIMESTAMP '2023-12-10'
    WHEN anomes <= '202312' THEN TIMESTAMP '2024-02-01'
    WHEN anomes = '202401' THEN TIMESTAMP '2024-02-20'
    WHEN anomes = '202402' THEN TIMESTAMP '2024-03-05'
END
