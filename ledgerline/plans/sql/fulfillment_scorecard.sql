WITH s AS (SELECT DISTINCT order_id, priority, unnest(shipments) AS x FROM sales_orders),
long AS (
  SELECT 'warehouse' AS dimension, x.warehouse AS value, x FROM s
  UNION ALL SELECT 'carrier', x.carrier, x FROM s
  UNION ALL SELECT 'priority', priority, x FROM s),
card AS (
  SELECT dimension, value, count(*) AS shipments, count(*) FILTER (WHERE x.on_time) AS on_time_count,
         avg(x.days_to_ship) AS avg_days_to_ship, avg(x.shipping_cost) AS avg_shipping_cost, sum(x.shipping_cost) AS total_shipping_cost
  FROM long GROUP BY ALL)
SELECT dimension, value, shipments, on_time_count, on_time_count / shipments * 100 AS on_time_pct, avg_days_to_ship,
       avg_shipping_cost, total_shipping_cost,
       rank() OVER (PARTITION BY dimension ORDER BY on_time_count / shipments DESC) AS on_time_rank
FROM card
