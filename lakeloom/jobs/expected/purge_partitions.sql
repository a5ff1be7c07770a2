SELECT year, month, day, count(*) AS rows_before,
    if(year = '2024' AND (month = '01' OR (month = '02' AND day IN ('29', '2'))), 0, count(*))
        AS rows_after
FROM clickstream
WHERE year <> '' AND month <> '' AND day <> ''
GROUP BY year, month, day
