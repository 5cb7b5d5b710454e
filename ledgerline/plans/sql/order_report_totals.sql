-- Line count and formatted total of every distinct order (the HTML body is checked separately).
WITH h AS (SELECT DISTINCT * FROM erp_order_headers),
l AS (SELECT order_number, COUNT(*) AS n, SUM(quantity * unit_price) AS v
      FROM (SELECT DISTINCT * FROM erp_order_items) GROUP BY order_number)
SELECT h.order_number, h.customer_number, CAST(COALESCE(l.n, 0) AS BIGINT) AS line_count,
       format('{:,.2f}', round(COALESCE(l.v, 0), 2)) AS formatted_total
FROM h LEFT JOIN l ON h.order_number = l.order_number
