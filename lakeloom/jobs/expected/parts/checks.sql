-- One readiness check per job, period and source.
WITH forms (names, unit, form) AS (VALUES
    (['anomesdia'], 'day', 'anomesdia={0}{1:02d}{2:02d}'),
    (['data'], 'day', 'data={0}-{1:02d}-{2:02d}'),
    (['year', 'month', 'day'], 'day', 'year={0}/month={1:02d}/day={2:02d}'),
    (['anomes'], 'month', 'anomes={0}{1:02d}'),
    (['year', 'month'], 'month', 'year={0}/month={1:02d}'),
    (['ano'], 'year', 'ano={0}'), (['year'], 'year', 'year={0}')
),
needed AS (
    SELECT job_id, period_start, source_table, s.lag AS lag_applied,
        date_trunc(f.unit, period_start) - s.lag * ('1 ' || f.unit)::INTERVAL AS d,
        format(f.form, year(d), month(d), day(d)) AS expected_partition
    FROM @schedule JOIN @jobs USING (job_id)
    JOIN @lagged_sources AS s ON s.target_table = target
    LEFT JOIN catalog_tables AS t ON t.full_name = source_table
    LEFT JOIN forms AS f ON f.names = [k.col_name FOR k IN t.partition_keys]
    WHERE as_of = DATE '2024-03-01' AND layout IN ('anomesdia', 'data', 'anomes')
        AND (t.full_name IS NULL OR f.form IS NOT NULL)
)
SELECT * EXCLUDE (d), EXISTS (
    FROM catalog_partitions WHERE full_name = source_table AND partition_spec = expected_partition
) AS exists_in_catalog
FROM needed
