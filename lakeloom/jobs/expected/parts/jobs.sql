-- Job definitions with their target, layout, step and valid bounds.
SELECT *,
    lower(trim(db, ' ')) || '.' || lower(trim(table_name, ' ')) AS target,
    trim(db, ' ') <> '' AND trim(table_name, ' ') <> '' AS is_named,
    lower(trim(partition_name, ' ')) AS layout,
    CASE WHEN layout IN ('anomesdia', 'data') THEN 'day' WHEN layout = 'ano' THEN 'year'
        ELSE 'month' END AS unit,
    ('1 ' || unit)::INTERVAL AS step,
    CASE layout WHEN 'anomesdia' THEN '{0}{1:02d}{2:02d}' WHEN 'anomes' THEN '{0}{1:02d}'
        WHEN 'ano' THEN '{0}' WHEN 'mes' THEN '{1:02d}' ELSE '{0}-{1:02d}-{2:02d}' END AS form,
    coalesce(defasagem, 0) AS lag,
    coalesce(dt_ini, '190001') = '190001' AND coalesce(dt_fim, '190001') = '190001' AS is_unbounded,
    CASE WHEN dt_ini <> '190001' AND regexp_full_match(dt_ini, '[1-9]\d{5}(\d\d)?')
        THEN try_strptime(left(dt_ini || '01', 8), '%Y%m%d') END AS start_bound,
    CASE WHEN dt_fim <> '190001' AND regexp_full_match(dt_fim, '[1-9]\d{5}(\d\d)?')
        THEN try_strptime(left(dt_fim || '01', 8), '%Y%m%d') END AS end_bound
FROM job_configs
