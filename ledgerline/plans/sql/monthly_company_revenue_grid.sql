-- Month x company ERP revenue grid, zero-filled.
WITH h AS (SELECT DISTINCT * FROM erp_order_headers), i AS (SELECT DISTINCT * FROM erp_order_items),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(order_date)), date_trunc('month', MAX(order_date)),
                  INTERVAL 1 MONTH)) AS DATE) AS month FROM h),
f AS (SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, h.company_code,
             SUM(i.quantity * i.unit_price) AS v, COUNT(DISTINCT h.order_number) AS n
      FROM i JOIN h ON i.order_number = h.order_number WHERE h.company_code IS NOT NULL GROUP BY 1, 2)
SELECT m.month, c.company_code, CAST(COALESCE(f.v, 0) AS DECIMAL(35,5)) AS line_value,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS order_count
FROM m CROSS JOIN (SELECT DISTINCT company_code FROM erp_companies) c
LEFT JOIN f ON f.month = m.month AND f.company_code = c.company_code
