-- ERP order value per company in Monday-start weeks.
SELECT company_code, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       CAST(COUNT(DISTINCT order_number) AS BIGINT) AS orders, CAST(SUM(net_value) AS DECIMAL(25,2)) AS net_value,
       CAST(COUNT(DISTINCT CASE WHEN order_type IN ('RE', 'CR') THEN order_number END) AS BIGINT) AS returns
FROM (SELECT DISTINCT * FROM erp_order_headers) GROUP BY 1, 2
