-- Top three materials per customer by line value, ties kept.
WITH ol AS ({order_lines_enriched}),
p AS (SELECT customer_number, material_number, material_description, SUM(line_total) AS line_value, COUNT(*) AS lines
      FROM ol GROUP BY ALL)
SELECT customer_number, material_number, material_description,
       CAST(rank() OVER (PARTITION BY customer_number ORDER BY line_value DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(line_value AS DECIMAL(35,5)) AS line_value, CAST(lines AS BIGINT) AS lines
FROM p QUALIFY rank <= 3
