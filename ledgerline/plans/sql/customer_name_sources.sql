-- Customer names from both systems, tagged by source, without duplicates.
SELECT 'ERP' AS source, name, customer_number FROM erp_customers
UNION
SELECT 'CRM', name, erp_customer_number FROM crm_accounts
