WITH stored AS (
    SELECT object_key, try(decode(sql_bytes)) AS as_utf8,
        array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(sql_bytes), '..')], '')
            AS as_latin1
    FROM store_objects
    WHERE sql_bytes IS NOT NULL
)
SELECT job_id,
    CASE WHEN inline_sql IS NOT NULL THEN 'inline' WHEN object_key IS NOT NULL THEN 'file'
        ELSE 'missing' END AS origin,
    object_key,
    CASE WHEN origin = 'file' THEN if(as_utf8 IS NULL, 'latin-1', 'utf-8') END AS encoding,
    coalesce(inline_sql, as_utf8, as_latin1) AS sql_text
FROM job_configs
LEFT JOIN stored ON inline_sql IS NULL
    AND object_key = path_sql_origem || if(path_sql_origem ILIKE '%.sql', '', '.sql')
