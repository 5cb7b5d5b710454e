-- Lifetime CRM won revenue against ERP header totals per linked account with wins.
WITH a AS (SELECT DISTINCT * FROM crm_accounts WHERE erp_customer_number IS NOT NULL AND erp_customer_number <> ''),
w AS (SELECT DISTINCT * FROM crm_opportunities WHERE stage_name = 'Closed Won'),
crm AS (SELECT a.erp_customer_number, a.name AS account_name, a.industry, a.owner_name,
               COUNT(*) AS crm_won_deals, SUM(w.amount) AS crm_won_total
        FROM a JOIN w ON a.id = w.account_id GROUP BY ALL),
erp AS (SELECT customer_number, COUNT(DISTINCT order_number) AS n, SUM(net_value) AS total
        FROM (SELECT DISTINCT * FROM erp_order_headers) GROUP BY customer_number),
j AS (SELECT crm.*, CASE WHEN erp.customer_number IS NULL THEN 0 ELSE erp.n END AS erp_order_count,
             CASE WHEN erp.customer_number IS NULL THEN 0 ELSE erp.total END AS erp_order_total
      FROM crm LEFT JOIN erp ON crm.erp_customer_number = erp.customer_number),
k AS (SELECT *, crm_won_total - erp_order_total AS delta,
             CASE WHEN greatest(crm_won_total, erp_order_total) = 0 THEN NULL
                  ELSE abs(crm_won_total - erp_order_total)::DOUBLE / greatest(crm_won_total, erp_order_total)::DOUBLE END AS ratio
      FROM j)
SELECT erp_customer_number, account_name, industry, owner_name, CAST(crm_won_deals AS BIGINT) AS crm_won_deals,
       CAST(crm_won_total AS DECIMAL(28,2)) AS crm_won_total, CAST(erp_order_count AS BIGINT) AS erp_order_count,
       CAST(erp_order_total AS DECIMAL(25,2)) AS erp_order_total, CAST(delta AS DECIMAL(29,2)) AS revenue_delta,
       CASE WHEN crm_won_total IS NULL THEN NULL
            WHEN erp_order_total = 0 AND crm_won_total > 0 THEN 100.0
            WHEN crm_won_total = 0 THEN 0.0
            ELSE round(ratio * 100, 1) END AS variance_pct,
       CASE WHEN erp_order_total = 0 AND crm_won_total > 0 THEN 'NO ERP ORDERS'
            WHEN COALESCE(ratio > 0.10, FALSE) THEN 'VARIANCE > 10%' ELSE 'OK' END AS flag
FROM k
