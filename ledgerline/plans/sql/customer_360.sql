-- Customer view: ERP history and CRM deals per customer master row.
WITH cm AS ({customer_master}), ol AS ({order_lines_enriched}), opp AS ({opportunity_enriched}),
os AS (SELECT customer_number, COUNT(DISTINCT order_number) AS n, SUM(line_total) AS v, MIN(order_date) AS f,
              MAX(order_date) AS l, COUNT(DISTINCT material_number) AS m FROM ol GROUP BY customer_number),
ops AS (SELECT erp_customer_number, COUNT(*) AS n,
               SUM(CASE WHEN stage_category = 'WON' THEN opportunity_amount END) AS won,
               SUM(CASE WHEN stage_category IN ('LATE_STAGE', 'EARLY_STAGE') THEN opportunity_amount END) AS pipe,
               COUNT(*) FILTER (WHERE stage_category = 'WON') AS wd,
               AVG(CASE WHEN stage_category = 'WON' THEN days_to_close END) AS avgd
        FROM opp WHERE erp_customer_number IS NOT NULL GROUP BY erp_customer_number)
SELECT cm.customer_number, cm.customer_name, cm.country_name, cm.city, cm.industry_sector_name, cm.customer_type,
       cm.company_code, cm.company_name, cm.company_currency, cm.crm_account_id, cm.is_linked, cm.crm_account_name,
       cm.crm_owner, cm.crm_annual_revenue,
       CAST(COALESCE(os.n, 0) AS BIGINT) AS total_erp_orders,
       CAST(COALESCE(os.v, 0) AS DECIMAL(35,5)) AS total_erp_order_value,
       os.f AS erp_first_order, os.l AS erp_last_order,
       CAST(COALESCE(os.m, 0) AS BIGINT) AS unique_materials,
       CAST(COALESCE(ops.n, 0) AS BIGINT) AS total_opportunities,
       CAST(COALESCE(ops.won, 0) AS DECIMAL(28,2)) AS won_revenue,
       CAST(COALESCE(ops.pipe, 0) AS DECIMAL(28,2)) AS open_deal_value,
       CAST(COALESCE(ops.wd, 0) AS BIGINT) AS won_deals,
       CAST(ops.avgd AS DOUBLE) AS avg_days_to_close,
       CASE WHEN COALESCE(os.n, 0) > 0 AND COALESCE(ops.wd, 0) > 0 THEN 'Active - Both Systems'
            WHEN COALESCE(os.n, 0) > 0 THEN 'Active - ERP Only'
            WHEN COALESCE(ops.wd, 0) > 0 THEN 'Active - CRM Only' ELSE 'Inactive' END AS engagement_status
FROM cm LEFT JOIN os ON cm.customer_number = os.customer_number
LEFT JOIN ops ON cm.customer_number = ops.erp_customer_number
