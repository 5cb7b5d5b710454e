WITH l AS (SELECT region, x.* FROM (SELECT DISTINCT order_id, region, unnest(lines) AS x FROM sales_orders)),
s AS (SELECT region, x.* FROM (SELECT DISTINCT order_id, region, unnest(shipments) AS x FROM sales_orders)),
o AS (SELECT region, count(*) AS total_orders FROM sales_orders GROUP BY region),
lm AS (SELECT region, sum(total_amount) AS total_revenue, sum(quantity) AS total_quantity, avg(unit_price) AS avg_unit_price,
              avg(discount_pct) AS avg_discount FROM l GROUP BY region),
sm AS (SELECT region, count(*) AS total_fulfillments, count(*) FILTER (WHERE on_time) AS on_time_count, avg(days_to_ship) AS avg_days_to_ship,
              avg(shipping_cost) AS avg_shipping_cost, sum(shipping_cost) AS total_shipping_cost FROM s GROUP BY region)
SELECT o.region, total_orders, total_revenue, total_quantity::BIGINT AS total_quantity, avg_unit_price, avg_discount,
       coalesce(total_fulfillments, 0) AS total_fulfillments, coalesce(on_time_count, 0) AS on_time_count,
       avg_days_to_ship, avg_shipping_cost, total_shipping_cost
FROM o LEFT JOIN lm ON o.region IS NOT DISTINCT FROM lm.region LEFT JOIN sm ON o.region IS NOT DISTINCT FROM sm.region
