-- Distinct opportunities with their account, stage category and days to close.
WITH o AS (SELECT DISTINCT * FROM crm_opportunities)
SELECT o.id AS opportunity_id, o.name AS opportunity_name, o.amount AS opportunity_amount, o.stage_name AS stage,
       CASE o.stage_name WHEN 'Closed Won' THEN 'WON' WHEN 'Closed Lost' THEN 'LOST'
            WHEN 'Negotiation' THEN 'LATE_STAGE' WHEN 'Proposal' THEN 'LATE_STAGE' ELSE 'EARLY_STAGE' END AS stage_category,
       o.close_date, o.type AS opportunity_type, o.lead_source, o.created_date,
       CAST(o.close_date - o.created_date AS INTEGER) AS days_to_close,
       o.account_id, a.name AS account_name, a.erp_customer_number, a.industry, a.billing_country,
       a.annual_revenue, a.owner_name AS account_owner
FROM o JOIN crm_accounts a ON o.account_id = a.id
