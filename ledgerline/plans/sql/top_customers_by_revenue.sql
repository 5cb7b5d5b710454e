-- Top 10 customers by line value.
WITH ol AS ({order_lines_enriched}),
c AS (SELECT customer_number, SUM(line_total) AS line_value, COUNT(DISTINCT order_number) AS order_count
      FROM ol GROUP BY customer_number)
SELECT CAST(row_number() OVER (ORDER BY line_value DESC NULLS LAST, customer_number) AS INTEGER) AS rank,
       customer_number, CAST(line_value AS DECIMAL(35,5)) AS line_value, CAST(order_count AS BIGINT) AS order_count
FROM c QUALIFY rank <= 10
