-- Each declared key's value in each distinct spec, as text and as the numbers it can be.
SELECT *,
    CASE WHEN raw NOT IN ('', '__HIVE_DEFAULT_PARTITION__') AND lower(raw) <> 'null'
        THEN raw END AS as_text,
    CASE WHEN declared LIKE '%int%' AND regexp_full_match(raw, '[+-]?\d+')
        THEN try_cast(raw AS BIGINT) END AS as_integer,
    CASE WHEN regexp_matches(declared, 'decimal|float|double')
        AND regexp_full_match(raw, '[+-]?\d+(\.\d+)?') THEN try_cast(raw AS DOUBLE) END AS as_number
FROM (
    SELECT full_name, partition_spec, ordinal::INT AS ordinal,
        lower(coalesce(partition_keys[ordinal].col_type, '')) AS declared,
        regexp_extract(split(partition_spec, '/')[ordinal], '(?s)=(.*)', 1) AS raw
    FROM (
        SELECT *, generate_subscripts(partition_keys, 1) AS ordinal
        FROM (SELECT DISTINCT full_name, partition_spec FROM catalog_partitions)
        JOIN catalog_tables USING (full_name)
    )
)
