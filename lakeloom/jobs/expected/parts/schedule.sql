-- The periods that each job loads on each run date of a month.
SELECT job_id, as_of,
    try(date_trunc(unit, as_of) - (lag + back) * step)::DATE AS period_start,
    format(form, year(period_start), month(period_start), day(period_start)) AS partition_value
FROM (
    SELECT *, unnest(generate_series(0, if(
        reprocessamento AND coalesce(dia_corte = day(as_of), true),
        coalesce(range_reprocessamento, 0), 0
    ))) AS back
    FROM (SELECT *, DATE '2024-02-01' + unnest(range(30))::INT AS as_of FROM @jobs WHERE layout <> '')
)
WHERE year(period_start) BETWEEN 1000 AND 9999
