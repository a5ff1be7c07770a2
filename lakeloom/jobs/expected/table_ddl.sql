WITH declared AS (
    SELECT *, strpos(full_name, '.') AS dot,
        ['`' || c.col_name || '` ' || c.col_type FOR c IN coalesce(data_columns, [])] AS cols,
        ['`' || c.col_name || '` ' || c.col_type FOR c IN coalesce(partition_keys, [])] AS keys
    FROM catalog_tables
)
SELECT full_name,
    CASE WHEN dot > 0 AND len(cols) > 0 AND list_count(cols || keys) = len(cols || keys) THEN
        'CREATE EXTERNAL TABLE IF NOT EXISTS `' || left(full_name, dot - 1) || '`.`'
        || substr(full_name, dot + 1) || '` (' || array_to_string(cols, ', ') || ') '
        || if(len(keys) > 0, 'PARTITIONED BY (' || array_to_string(keys, ', ') || ') ', '')
        || 'STORED AS PARQUET LOCATION ''' || folder
        || ''' TBLPROPERTIES (''classification''=''parquet'');'
    END AS ddl
FROM declared
