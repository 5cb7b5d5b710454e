-- ERP customers with country text, company by country and linked CRM account.
SELECT c.customer_number, c.name AS customer_name, c.name_2 AS customer_name_2, c.street AS street_address,
       c.city, c.postal_code, c.country_code, t.country_name, c.industry_code AS industry_sector_code,
       CASE c.industry_code WHEN 'MACH' THEN 'Machinery' WHEN 'META' THEN 'Metals' WHEN 'AUTO' THEN 'Automotive'
            WHEN 'ELEC' THEN 'Electronics' WHEN 'CHEM' THEN 'Chemicals' WHEN 'TECH' THEN 'Technology'
            ELSE c.industry_code END AS industry_sector_name,
       c.account_group,
       CASE c.account_group WHEN 'ZDOM' THEN 'Domestic' WHEN 'ZINT' THEN 'International' ELSE 'Other' END AS customer_type,
       k.company_code, k.company_name, k.currency AS company_currency,
       a.id AS crm_account_id, a.name AS crm_account_name, a.industry AS crm_industry,
       a.annual_revenue AS crm_annual_revenue, a.owner_name AS crm_owner, a.created_date AS crm_created_date,
       a.id IS NOT NULL AS is_linked
FROM erp_customers c
LEFT JOIN (SELECT country_code, country_name FROM erp_countries WHERE language = 'E') t ON c.country_code = t.country_code
LEFT JOIN erp_companies k ON c.country_code = k.country_code
LEFT JOIN crm_accounts a ON c.customer_number = a.erp_customer_number
