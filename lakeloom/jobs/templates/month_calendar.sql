-- Every day in the month of the date being loaded. Weeks and weekdays follow ISO 8601.
SELECT
    data,
    date_format(data, 'yyyyMMdd') AS anomesdia,
    bigint(dayofmonth(data)) AS dia,
    bigint(weekofyear(data)) AS semana_ano,
    bigint(weekday(data) + 1) AS dia_semana,
    date_format(data, 'EEEE') AS nome_dia,
    bigint(quarter(data)) AS trimestre,
    bigint(year(data)) AS ano,
    bigint(month(data)) AS mes
FROM explode(sequence(trunc(date('{data}'), 'month'), last_day(date('{data}')))) AS days (data)
