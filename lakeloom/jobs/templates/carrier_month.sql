-- One carrier's deliveries in one month. Only a real date from the year 1000 on lies in a month.
SELECT entrega_id, pedido_id, status_entrega, data, transportadora, anomes
FROM (
    SELECT *, replace(left(data, 7), '-', '') AS anomes
    FROM logistica
    WHERE CASE WHEN data RLIKE '^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\\z' THEN try_cast(data AS DATE) END IS NOT NULL
)
WHERE transportadora = '{transportadora}' AND anomes = '{anomes}'
