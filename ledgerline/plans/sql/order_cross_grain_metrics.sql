-- Order-grain and line-grain metrics per customer and month, each at its own grain.
WITH h AS (SELECT DISTINCT * FROM erp_order_headers), i AS (SELECT DISTINCT * FROM erp_order_items),
o AS (SELECT customer_number, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             COUNT(DISTINCT order_number) AS oc, SUM(net_value) AS nv FROM h GROUP BY 1, 2),
l AS (SELECT h.customer_number, CAST(date_trunc('month', h.order_date) AS DATE) AS order_month,
             COUNT(*) AS lc, SUM(i.quantity) AS lq, SUM(i.quantity * i.unit_price) AS lv
      FROM i JOIN h ON i.order_number = h.order_number GROUP BY 1, 2)
SELECT COALESCE(o.customer_number, l.customer_number) AS customer_number,
       COALESCE(o.order_month, l.order_month) AS order_month,
       CAST(COALESCE(oc, 0) AS BIGINT) AS order_count, CAST(nv AS DECIMAL(25,2)) AS order_net_value,
       CAST(COALESCE(lc, 0) AS BIGINT) AS line_count, CAST(lq AS DECIMAL(23,3)) AS line_quantity,
       CAST(lv AS DECIMAL(35,5)) AS line_value
FROM o FULL JOIN l ON o.customer_number IS NOT DISTINCT FROM l.customer_number
                  AND o.order_month IS NOT DISTINCT FROM l.order_month
