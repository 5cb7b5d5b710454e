-- The nine declared data tests on the silver and gold models.
WITH cm AS ({customer_master}), ol AS ({order_lines_enriched}), opp AS ({opportunity_enriched}),
c3 AS ({customer_360}), rs AS ({revenue_summary}),
t AS (
  SELECT 'customer_master' AS model, 'customer_number' AS column_name, 'not_null' AS test,
         COUNT(*) FILTER (WHERE customer_number IS NULL) AS failures FROM cm
  UNION ALL SELECT 'customer_master', 'customer_number', 'unique', COUNT(*) FROM
    (SELECT customer_number FROM cm WHERE customer_number IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'order_lines_enriched', 'order_number', 'not_null', COUNT(*) FILTER (WHERE order_number IS NULL) FROM ol
  UNION ALL SELECT 'opportunity_enriched', 'opportunity_id', 'not_null', COUNT(*) FILTER (WHERE opportunity_id IS NULL) FROM opp
  UNION ALL SELECT 'opportunity_enriched', 'opportunity_id', 'unique', COUNT(*) FROM
    (SELECT opportunity_id FROM opp WHERE opportunity_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'customer_360', 'customer_number', 'not_null', COUNT(*) FILTER (WHERE customer_number IS NULL) FROM c3
  UNION ALL SELECT 'customer_360', 'customer_number', 'unique', COUNT(*) FROM
    (SELECT customer_number FROM c3 WHERE customer_number IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'customer_360', 'engagement_status', 'accepted_values', COUNT(*) FILTER (WHERE engagement_status IS NOT NULL
    AND engagement_status NOT IN ('Active - Both Systems', 'Active - ERP Only', 'Active - CRM Only', 'Inactive')) FROM c3
  UNION ALL SELECT 'revenue_summary', 'revenue_month', 'not_null', COUNT(*) FILTER (WHERE revenue_month IS NULL) FROM rs)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
