WITH orders AS (
    SELECT anomesdia,
        (SELECT count(*) FROM faturamento AS f
            WHERE f.cliente_id = p.cliente_id AND f.anomes = d.anomes) AS bills,
        (SELECT count(*) FROM logistica AS l
            WHERE l.pedido_id = p.pedido_id AND l.data = d.data) AS deliveries,
        (SELECT count(*) FROM clickstream AS c WHERE c.cliente_id = p.cliente_id
            AND c.year = d.year AND c.month = d.month AND c.day = d.day) AS clicks
    FROM pedidos AS p JOIN @days AS d USING (anomesdia)
)
SELECT anomesdia, count(bills) AS order_rows,
    count(*) FILTER (bills = 0) AS no_billing,
    count(*) FILTER (deliveries = 0) AS no_delivery,
    count(*) FILTER (clicks = 0) AS no_click,
    count(*) FILTER (bills * deliveries * clicks > 0) AS kept_orders,
    coalesce(sum(bills * deliveries * clicks), 0)::BIGINT AS view_rows,
    coalesce(max(bills * deliveries * clicks), 0) AS max_fanout
FROM @days LEFT JOIN orders USING (anomesdia)
GROUP BY anomesdia
