WITH parsed AS (
    SELECT entrega_id, data AS raw_value, regexp_replace(data, '\D', '', 'g') AS digits,
        CASE WHEN length(digits) IN (4, 6, 8) AND digits >= '1'
            THEN try_strptime(left(digits || '0101', 8), '%Y%m%d') END AS d
    FROM logistica
)
SELECT entrega_id, raw_value,
    coalesce(strftime(d, '%Y%m%d'), raw_value) AS anomesdia,
    coalesce(strftime(d, '%Y%m'), raw_value) AS anomes,
    coalesce(strftime(d, '%Y-%m-%d'), raw_value) AS data,
    coalesce(strftime(d, '%Y'), raw_value) AS year,
    coalesce(strftime(d, '%m'), raw_value) AS month,
    coalesce(strftime(d, '%d'), raw_value) AS day
FROM parsed
