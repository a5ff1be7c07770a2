-- The periods between each job's bounds.
SELECT job_id, p::DATE AS period_start, format(form, year(p), month(p), day(p)) AS partition_value
FROM (
    SELECT *,
        unnest(generate_series(date_trunc(unit, start_bound), date_trunc(unit, end_bound), step)) AS p
    FROM @jobs
    WHERE layout <> '' AND start_bound <= end_bound
)
