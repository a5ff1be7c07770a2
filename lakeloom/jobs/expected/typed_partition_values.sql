SELECT full_name, partition_spec, ordinal,
    CASE WHEN as_text IS NULL THEN 'empty' WHEN as_integer IS NOT NULL THEN 'integer'
        WHEN as_number IS NOT NULL THEN 'number' ELSE 'text' END AS kind,
    as_integer AS integer_value, if(kind = 'number', as_number, NULL) AS number_value,
    if(kind = 'text', as_text, NULL) AS text_value
FROM @key_values
