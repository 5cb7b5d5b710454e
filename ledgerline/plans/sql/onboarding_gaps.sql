-- Linked customers lacking a country text or a company.
WITH cm AS ({customer_master})
SELECT customer_number, customer_name, country_code, company_code,
       CASE WHEN country_name IS NULL THEN 'MISSING' ELSE 'OK' END AS country_lookup,
       CASE WHEN company_name IS NULL THEN 'MISSING' ELSE 'OK' END AS company_lookup,
       crm_account_id, crm_account_name
FROM cm WHERE is_linked AND (country_name IS NULL OR company_name IS NULL)
