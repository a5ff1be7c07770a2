WITH parsed AS (
    SELECT run_id, seq, partition_value, trim(partition_value, ' ') AS v,
        CASE
            WHEN v LIKE '%-%' THEN
                if(regexp_full_match(v, '[1-9]\d{3}-\d\d?-\d\d?'), try_strptime(v, '%Y-%m-%d'), NULL)
            WHEN regexp_full_match(v, '[1-9]\d{5}') THEN try_strptime(v || '01', '%Y%m%d')
            WHEN regexp_matches(v, '^[1-9]\d{7}') THEN try_strptime(left(v, 8), '%Y%m%d')
        END AS d
    FROM @lines
)
SELECT run_id, seq, partition_value,
    coalesce(strftime(d, '%Y'), partition_value) AS ano,
    coalesce(strftime(d, '%m'), partition_value) AS mes,
    coalesce(strftime(d, '%Y%m'), partition_value) AS anomes,
    coalesce(strftime(d, '%Y%m%d'), partition_value) AS anomesdia,
    coalesce(strftime(d, '%Y-%m-%d'), partition_value) AS data
FROM parsed
