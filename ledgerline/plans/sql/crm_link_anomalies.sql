-- Accounts whose ERP link is null, empty, padded, missing zeros, dangling or shared.
WITH k AS (SELECT DISTINCT customer_number FROM erp_customers),
h AS (SELECT erp_customer_number, COUNT(DISTINCT id) AS n FROM crm_accounts
      WHERE erp_customer_number IS NOT NULL AND erp_customer_number <> '' GROUP BY 1),
a AS (SELECT a.id, a.name, a.erp_customer_number AS l, e.customer_number AS exact_hit,
             t.customer_number AS trim_hit, p.customer_number AS pad_hit, h.n AS holders
      FROM crm_accounts a
      LEFT JOIN k e ON a.erp_customer_number = e.customer_number
      LEFT JOIN k t ON trim(a.erp_customer_number, ' ') = t.customer_number
      LEFT JOIN k p ON lpad(a.erp_customer_number, 10, '0') = p.customer_number
      LEFT JOIN h ON a.erp_customer_number = h.erp_customer_number),
b AS (SELECT *, CASE WHEN l IS NULL THEN 'NULL' WHEN l = '' THEN 'EMPTY'
                     WHEN l <> trim(l, ' ') AND trim_hit IS NOT NULL THEN 'PADDED'
                     WHEN regexp_full_match(l, '[0-9]+') AND length(l) < 10 AND pad_hit IS NOT NULL THEN 'MISSING_ZEROS'
                     WHEN exact_hit IS NULL THEN 'NO_SUCH_CUSTOMER'
                     WHEN holders > 1 THEN 'SHARED' END AS issue FROM a)
SELECT id AS account_id, name AS account_name, l AS erp_customer_number, issue,
       CASE issue WHEN 'PADDED' THEN trim_hit WHEN 'MISSING_ZEROS' THEN pad_hit WHEN 'SHARED' THEN exact_hit END
         AS repaired_customer_number
FROM b WHERE issue IS NOT NULL
