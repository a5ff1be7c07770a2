WITH months AS (
    SELECT DISTINCT date_trunc('month', try_strptime(anomesdia, '%Y%m%d')) AS m
    FROM pedidos WHERE regexp_full_match(anomesdia, '\d{8}') AND anomesdia >= '1900'
)
SELECT d::DATE AS data, strftime(d, '%Y%m%d') AS anomesdia, day(d) AS dia, week(d) AS semana_ano,
    isodow(d) AS dia_semana, dayname(d) AS nome_dia, quarter(d) AS trimestre, year(d) AS ano,
    month(d) AS mes
FROM (SELECT unnest(range(m, m + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS d FROM months)
ORDER BY data
