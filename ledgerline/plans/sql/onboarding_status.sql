-- Onboarding status of every CRM account as of 2026-06-30.
WITH cm AS ({customer_master}), ol AS ({order_lines_enriched}),
acc AS (SELECT DISTINCT * FROM crm_accounts),
lk AS (SELECT DISTINCT customer_number, country_name, company_name FROM cm),
won AS (SELECT account_id, COUNT(*) AS n, SUM(amount) AS amt FROM (SELECT DISTINCT * FROM crm_opportunities)
        WHERE stage_name = 'Closed Won' GROUP BY account_id),
ords AS (SELECT customer_number, COUNT(DISTINCT order_number) AS n FROM ol GROUP BY customer_number),
b AS (SELECT a.id AS account_id, a.name AS account_name, a.industry, a.annual_revenue,
             a.erp_customer_number AS erp_link, a.created_date AS crm_created,
             CAST(DATE '2026-06-30' - a.created_date AS INTEGER) AS days_in_crm,
             CAST(COALESCE(w.n, 0) AS BIGINT) AS won_deals, CAST(COALESCE(w.amt, 0) AS DECIMAL(28,2)) AS won_amount,
             lk.country_name, lk.company_name, CAST(COALESCE(o.n, 0) AS BIGINT) AS erp_order_count
      FROM acc a LEFT JOIN lk ON a.erp_customer_number = lk.customer_number
      LEFT JOIN won w ON a.id = w.account_id
      LEFT JOIN ords o ON a.erp_customer_number = o.customer_number),
s AS (SELECT *, CASE WHEN erp_link IS NOT NULL AND country_name IS NOT NULL AND company_name IS NOT NULL
                          AND erp_order_count > 0 THEN 'COMPLETE'
                     WHEN erp_link IS NOT NULL THEN 'LINKED_INCOMPLETE'
                     WHEN won_deals > 0 OR annual_revenue > 1000000 OR days_in_crm > 90 THEN 'UNLINKED_INVESTIGATE'
                     ELSE 'UNLINKED_OK' END AS status FROM b)
SELECT *, CAST(CASE status WHEN 'UNLINKED_INVESTIGATE' THEN 1 WHEN 'LINKED_INCOMPLETE' THEN 2
                           WHEN 'COMPLETE' THEN 3 ELSE 4 END AS INTEGER) AS priority
FROM s
