WITH won AS (SELECT DISTINCT o.id, o.account_id, a.erp_customer_number, o.close_date, o.amount
             FROM (SELECT DISTINCT * FROM crm_opportunities) o JOIN crm_accounts a ON o.account_id = a.id
             WHERE o.stage_name = 'Closed Won' AND a.erp_customer_number IS NOT NULL),
nxt AS (SELECT w.id, min((h.order_date, h.order_number)) AS n FROM won w JOIN erp_order_headers h
        ON h.customer_number = w.erp_customer_number AND h.order_date >= w.close_date
        WHERE coalesce(h.order_type, '') NOT IN ('RE', 'CR') GROUP BY w.id)
SELECT w.id AS opportunity_id, account_id, erp_customer_number, close_date, amount AS opportunity_amount, n[2] AS next_order_number,
       n[1] AS next_order_date, date_diff('day', close_date, n[1]) AS days_to_order,
       CASE WHEN close_date IS NOT NULL THEN n IS NOT NULL END AS has_order
FROM won w LEFT JOIN nxt USING (id)
