SELECT job_id, if(bool_or(NOT exists_in_catalog), 'BLOCKED', 'APPROVED') AS status,
    count(exists_in_catalog) AS checks, count(*) FILTER (NOT exists_in_catalog) AS failed_checks
FROM @jobs LEFT JOIN @checks USING (job_id)
WHERE layout IN ('anomesdia', 'data', 'anomes')
GROUP BY job_id
