-- Distinct values and row counts of the coded columns.
SELECT 'erp_customers' AS table_name, 'country_code' AS column_name, country_code AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM erp_customers GROUP BY 3
UNION ALL SELECT 'erp_customers', 'industry_code', industry_code, COUNT(*) FROM erp_customers GROUP BY 3
UNION ALL SELECT 'erp_customers', 'account_group', account_group, COUNT(*) FROM erp_customers GROUP BY 3
UNION ALL SELECT 'erp_order_headers', 'order_type', order_type, COUNT(*) FROM erp_order_headers GROUP BY 3
UNION ALL SELECT 'erp_order_headers', 'currency', currency, COUNT(*) FROM erp_order_headers GROUP BY 3
UNION ALL SELECT 'crm_opportunities', 'stage_name', stage_name, COUNT(*) FROM crm_opportunities GROUP BY 3
UNION ALL SELECT 'plant_issues', 'severity', severity, COUNT(*) FROM plant_issues GROUP BY 3
UNION ALL SELECT 'plant_issues', 'status', status, COUNT(*) FROM plant_issues GROUP BY 3
