-- Orphan keys, repeated grain and fan-out in the raw extracts.
SELECT 'orphan_item_orders' AS check_name, CAST(COUNT(*) AS BIGINT) AS failures FROM
  (SELECT DISTINCT order_number, item_number FROM erp_order_items
   WHERE order_number NOT IN (SELECT order_number FROM erp_order_headers))
UNION ALL SELECT 'orphan_header_customers', COUNT(*) FROM
  (SELECT DISTINCT order_number FROM erp_order_headers WHERE customer_number NOT IN (SELECT customer_number FROM erp_customers))
UNION ALL SELECT 'orphan_item_materials', COUNT(*) FROM
  (SELECT DISTINCT order_number, item_number FROM erp_order_items
   WHERE material_number NOT IN (SELECT material_number FROM erp_materials))
UNION ALL SELECT 'orphan_opportunity_accounts', COUNT(*) FROM
  (SELECT DISTINCT id FROM crm_opportunities WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM crm_accounts))
UNION ALL SELECT 'repeated_header_keys', COUNT(*) FROM
  (SELECT order_number FROM erp_order_headers GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'repeated_item_grain', COUNT(*) FROM
  (SELECT order_number, item_number FROM erp_order_items GROUP BY 1, 2 HAVING COUNT(*) > 1)
UNION ALL SELECT 'repeated_opportunity_ids', COUNT(*) FROM
  (SELECT id FROM crm_opportunities GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'company_fanout', COUNT(*) FROM
  (SELECT DISTINCT customer_number FROM erp_customers
   WHERE country_code IN (SELECT country_code FROM erp_companies GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'link_fanout', COUNT(*) FROM
  (SELECT erp_customer_number FROM crm_accounts WHERE erp_customer_number IS NOT NULL AND erp_customer_number <> ''
   GROUP BY 1 HAVING COUNT(DISTINCT id) > 1)
