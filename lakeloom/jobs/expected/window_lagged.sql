SELECT job_id, try(date_trunc(unit, DATE '2024-03-01') - lag * step)::DATE AS period_start,
    format(form, year(period_start), month(period_start), day(period_start)) AS partition_value
FROM @jobs
WHERE layout <> '' AND year(period_start) BETWEEN 1000 AND 9999
