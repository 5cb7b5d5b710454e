-- Orders whose header net value disagrees with their lines.
WITH h AS (SELECT DISTINCT * FROM erp_order_headers),
l AS (SELECT order_number, COUNT(*) AS n, SUM(quantity * unit_price) AS v, bool_or(unit_price IS NULL) AS miss
      FROM (SELECT DISTINCT * FROM erp_order_items) GROUP BY order_number),
j AS (SELECT h.order_number, h.customer_number, h.order_type, h.net_value, l.v AS line_value,
             COALESCE(l.n, 0) AS line_count, l.miss FROM h LEFT JOIN l ON h.order_number = l.order_number),
s AS (SELECT *, CASE WHEN line_count = 0 THEN 'NO LINES' WHEN net_value IS NULL THEN 'NULL NET VALUE'
                     WHEN miss THEN 'LINE PRICE MISSING' WHEN net_value <> line_value THEN 'MISMATCH' END AS status FROM j)
SELECT order_number, customer_number, order_type, net_value, CAST(line_value AS DECIMAL(35,5)) AS line_value,
       CAST(line_count AS BIGINT) AS line_count, CAST(net_value - line_value AS DECIMAL(36,5)) AS difference, status
FROM s WHERE status IS NOT NULL
