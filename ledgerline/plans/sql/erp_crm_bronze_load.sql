-- Row count of every raw ERP and CRM extract, repeated rows counted.
SELECT 'erp_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM erp_customers
UNION ALL SELECT 'erp_countries', COUNT(*) FROM erp_countries
UNION ALL SELECT 'erp_companies', COUNT(*) FROM erp_companies
UNION ALL SELECT 'erp_materials', COUNT(*) FROM erp_materials
UNION ALL SELECT 'erp_order_headers', COUNT(*) FROM erp_order_headers
UNION ALL SELECT 'erp_order_items', COUNT(*) FROM erp_order_items
UNION ALL SELECT 'crm_accounts', COUNT(*) FROM crm_accounts
UNION ALL SELECT 'crm_opportunities', COUNT(*) FROM crm_opportunities
