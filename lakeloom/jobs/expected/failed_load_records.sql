-- Error messages are free text, so only their presence is stated.
SELECT scenario, status, scenario = 'unquoted_placeholder' AS table_exists,
    if(scenario = 'unquoted_placeholder',
        (SELECT count(*) FROM pedidos SEMI JOIN @days USING (anomesdia)), 0) AS rows_loaded,
    1::BIGINT AS record_count, status = 'Failed' AS error_message
FROM (VALUES
    ('no_partition_column', 'Failed'), ('syntax_error', 'Failed'), ('missing_variable', 'Failed'),
    ('missing_sql_file', 'Failed'), ('unquoted_placeholder', 'Success'), ('empty_window', 'Success')
) AS t (scenario, status)
