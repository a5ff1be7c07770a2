-- The events of the logs that are JSON arrays of objects.
SELECT run_id, ordinal::INT AS ordinal, lower(trim(target_table, ' ')) AS target_table,
    CASE WHEN regexp_full_match(e ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')
        THEN make_timestamp(epoch_us(try_strptime(e ->> 'timestamp', '%Y-%m-%dT%H:%M:%S%z')))
    END AS event_time,
    upper(e ->> 'level') AS log_level, e ->> 'logger' AS logger, e ->> 'message' AS message,
    e ->> 'module' AS module_name, written_at,
    coalesce(log_level IN ('ERROR', 'CRITICAL'), false) AS is_error
FROM (
    SELECT run_id, target_table, written_at, unnest(items) AS e,
        generate_subscripts(items, 1) AS ordinal
    FROM (SELECT *, json_extract(if(json_valid(log_json), log_json, '[]'), '$[*]') AS items FROM log_files)
    WHERE len([item FOR item IN items IF coalesce(json_type(item), '') <> 'OBJECT']) = 0
)
