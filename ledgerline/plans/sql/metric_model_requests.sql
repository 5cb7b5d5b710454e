WITH lines AS (
    SELECT DISTINCT order_id, channel, priority, region, l
    FROM (SELECT order_id, channel, priority, region, unnest(lines) AS l FROM sales_orders)
), shipments AS (
    SELECT DISTINCT order_id, priority, region, s
    FROM (SELECT order_id, priority, region, unnest(shipments) AS s FROM sales_orders)
), by_warehouse AS (
    SELECT s.warehouse AS d, count(*) FILTER (WHERE s.on_time) AS on_time, count(*) AS n FROM shipments GROUP BY ALL
), by_carrier AS (
    SELECT s.carrier AS d, avg(CAST(s.shipping_cost AS DOUBLE)) AS cost, avg(s.days_to_ship) AS days FROM shipments GROUP BY ALL
), west AS (
    SELECT o.priority AS d, count(*) AS orders,
           (SELECT sum(l.l.total_amount) FROM lines l WHERE l.region = 'West' AND l.priority IS NOT DISTINCT FROM o.priority) AS revenue,
           (SELECT sum(s.s.shipping_cost) FROM shipments s WHERE s.region = 'West' AND s.priority IS NOT DISTINCT FROM o.priority) AS cost
    FROM sales_orders o WHERE o.region = 'West' GROUP BY o.priority
)
SELECT 1 AS request_id, d AS dimension_1, NULL AS dimension_2, 'on_time_count' AS metric, CAST(on_time AS DOUBLE) AS value FROM by_warehouse
UNION ALL SELECT 1, d, NULL, 'total_fulfillments', n FROM by_warehouse
UNION ALL SELECT 2, d, NULL, 'avg_shipping_cost', cost FROM by_carrier
UNION ALL SELECT 2, d, NULL, 'avg_days_to_ship', days FROM by_carrier
UNION ALL SELECT 3, l.category, channel, 'total_revenue', CAST(sum(l.total_amount) AS DOUBLE) FROM lines GROUP BY l.category, channel
UNION ALL SELECT 4, d, NULL, 'total_orders', orders FROM west
UNION ALL SELECT 4, d, NULL, 'total_revenue', revenue FROM west
UNION ALL SELECT 4, d, NULL, 'total_shipping_cost', cost FROM west
