WITH parsed AS (
    SELECT run_id, ordinal, lag_applied, split_part(partition_spec, '=', 1) AS layout,
        substr(partition_spec, length(layout) + 2) AS v,
        CASE WHEN regexp_matches(lower(layout), 'anomesdia|data') THEN 'day'
            WHEN lower(layout) LIKE '%anomes%' THEN 'month'
            WHEN regexp_matches(lower(layout), 'ano|year') THEN 'year' END AS unit,
        CASE
            WHEN unit = 'day' AND regexp_full_match(v, '\d{8}|\d{4}-\d\d?-\d\d?')
                THEN try_strptime(v, ['%Y%m%d', '%Y-%m-%d'])
            WHEN unit = 'month' AND regexp_full_match(v, '\d{6}|\d{4}-\d\d?')
                THEN try_strptime(v, ['%Y%m', '%Y-%m'])
            WHEN unit = 'year' AND regexp_full_match(v, '\d{4}') THEN try_strptime(v, '%Y')
        END AS d,
        try(d - lag_applied * ('1 ' || unit)::INTERVAL) AS moved,
        left(strftime(moved, '%Y-%m-%d'), CASE unit WHEN 'day' THEN 10 WHEN 'month' THEN 7 ELSE 4 END)
            AS dashed
    FROM @source_entries
    WHERE partition_spec LIKE '%=%' AND partition_spec NOT LIKE '%/%'
)
SELECT run_id, ordinal, layout, v AS partition_value, lag_applied,
    CASE WHEN lag_applied <> 0 AND year(d) >= 1000 AND year(moved) BETWEEN 1000 AND 9999
        THEN if(v LIKE '%-%', dashed, replace(dashed, '-', '')) ELSE v END AS shifted_value
FROM parsed
