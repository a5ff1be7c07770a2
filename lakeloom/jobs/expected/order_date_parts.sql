SELECT pedido_id, anomesdia, d AS order_date, date_trunc('month', d)::DATE AS month_start,
    last_day(d) AS month_end, d - 1 AS previous_day, (d - INTERVAL 1 MONTH)::DATE AS month_before,
    week(d)::INT AS semana_ano, isodow(d)::INT AS dia_semana, dayname(d) AS nome_dia,
    quarter(d)::INT AS trimestre
FROM (
    SELECT *, CASE WHEN regexp_full_match(anomesdia, '\d{8}') AND anomesdia >= '1900'
        THEN try_strptime(anomesdia, '%Y%m%d')::DATE END AS d
    FROM pedidos
)
ORDER BY order_date NULLS LAST
