-- CRM accounts with no ERP link and the deal value on them.
WITH a AS (SELECT DISTINCT * FROM crm_accounts WHERE erp_customer_number IS NULL OR erp_customer_number = ''),
o AS (SELECT DISTINCT * FROM crm_opportunities)
SELECT a.id AS account_id, a.name AS account_name, a.industry, a.billing_country, a.owner_name, a.annual_revenue,
       CAST(COUNT(o.id) AS BIGINT) AS total_opportunities,
       CAST(COUNT(o.id) FILTER (WHERE o.stage_name = 'Closed Won') AS BIGINT) AS closed_won_deals,
       CAST(COALESCE(SUM(CASE WHEN o.stage_name = 'Closed Won' THEN o.amount END), 0) AS DECIMAL(28,2)) AS closed_won_revenue,
       CAST(COALESCE(SUM(o.amount), 0) AS DECIMAL(28,2)) AS value_at_risk
FROM a LEFT JOIN o ON a.id = o.account_id
GROUP BY ALL
