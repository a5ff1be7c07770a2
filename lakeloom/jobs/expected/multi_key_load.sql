SELECT entrega_id, pedido_id, status_entrega, data, transportadora, data[1:4] || data[6:7] AS anomes
FROM logistica
WHERE regexp_full_match(data, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') AND try_cast(data AS DATE) IS NOT NULL
    AND transportadora NOT IN ('', '__HIVE_DEFAULT_PARTITION__')
    AND (ingested_at < TIMESTAMP '2024-02-15' OR data[1:7] IN ('2024-02', '2024-03')
        AND transportadora IN ('D''Orvalim Fretes', 'Brisquel Norte/Sul', 'Trevolim Log'))
