-- The registration calls that name a real day or month.
SELECT *, coalesce(as_day, as_month)::DATE AS period, if(as_day IS NULL, 'month', 'day') AS grain
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(
            partition_spec, 'anomesdia=\d{8}|data=\d{4}-\d\d-\d\d|year=\d{4}/month=\d\d/day=\d\d'
        ) THEN try_strptime(
            partition_spec, ['anomesdia=%Y%m%d', 'data=%Y-%m-%d', 'year=%Y/month=%m/day=%d']
        ) END AS as_day,
        CASE WHEN regexp_full_match(partition_spec, 'anomes=\d{6}|year=\d{4}/month=\d\d')
            THEN try_strptime(partition_spec, ['anomes=%Y%m', 'year=%Y/month=%m']) END AS as_month
    FROM catalog_partitions
)
WHERE year(coalesce(as_day, as_month)) >= 1
