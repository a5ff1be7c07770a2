WITH segments AS (
    SELECT *,
        [s FOR s IN split(partition_spec, '/') IF s ILIKE 'year=%'] AS years,
        [s FOR s IN split(partition_spec, '/') IF s ILIKE 'month=%'] AS months,
        [s FOR s IN split(partition_spec, '/') IF s ILIKE 'day=%'] AS days
    FROM @source_entries
),
parsed AS (
    SELECT *, years[-1] AS y, months[-1] AS m, if(m IS NULL, NULL, days[-1]) AS d,
        [y[6:], coalesce(m[7:], '1'), coalesce(d[5:], '1')] AS fields,
        CASE WHEN regexp_full_match(array_to_string(fields, '/'), '\d+/\d+/\d+')
            THEN try(make_date(fields[1]::INT, fields[2]::INT, fields[3]::INT)) END AS start,
        if(d IS NOT NULL, INTERVAL 1 DAY, if(m IS NOT NULL, INTERVAL 1 MONTH, INTERVAL 1 YEAR)) AS step
    FROM segments
    WHERE len(years) > 0
)
SELECT run_id, ordinal, partition_spec, lag_applied,
    CASE WHEN lag_applied <> 0 AND year(start) BETWEEN 1000 AND 9999
        AND year(moved) BETWEEN 1000 AND 9999
    THEN concat_ws('/',
        y[:5] || strftime(moved, '%Y'), m[:6] || strftime(moved, '%m'), d[:4] || strftime(moved, '%d'))
    ELSE partition_spec END AS shifted_spec
FROM (SELECT *, try(start - lag_applied * step) AS moved FROM parsed)
