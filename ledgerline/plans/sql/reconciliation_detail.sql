-- ERP lines and CRM won deals of flagged customers in 2026-01-01 .. 2026-06-30.
WITH r AS ({revenue_reconciliation}), ol AS ({order_lines_enriched}), opp AS ({opportunity_enriched}),
f AS (SELECT DISTINCT customer_number FROM r WHERE is_flagged)
SELECT customer_number, 'ERP' AS side, order_number AS reference, item_number AS item, order_date AS event_date,
       material_description AS description, order_quantity AS quantity, unit_price,
       CAST(line_total AS DECIMAL(25,5)) AS amount, currency, CAST(NULL AS VARCHAR) AS stage
FROM ol WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' AND customer_number IN (SELECT customer_number FROM f)
UNION ALL
SELECT erp_customer_number, 'CRM', opportunity_id, NULL, close_date, opportunity_name, NULL, NULL,
       CAST(opportunity_amount AS DECIMAL(25,5)), NULL, stage
FROM opp WHERE stage_category = 'WON' AND close_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  AND erp_customer_number IN (SELECT customer_number FROM f)
