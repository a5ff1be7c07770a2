WITH segments AS (
    SELECT *, unnest(split(partition_spec, '/')) AS segment,
        generate_subscripts(split(partition_spec, '/'), 1) AS ordinal
    FROM (SELECT DISTINCT full_name, partition_spec FROM catalog_partitions)
)
SELECT full_name, partition_spec, ordinal::INT AS ordinal, split_part(segment, '=', 1) AS key_name,
    CASE WHEN raw NOT IN ('', '__HIVE_DEFAULT_PARTITION__') THEN array_to_string([
        if(length(piece) = 3, chr(('0x' || piece[2:])::INT), piece)
        FOR piece IN regexp_extract_all(raw, '(?s)%[0-7][0-9a-fA-F]|.')
    ], '') END AS key_value
FROM (SELECT *, regexp_extract(segment, '(?s)=(.*)', 1) AS raw FROM segments)
