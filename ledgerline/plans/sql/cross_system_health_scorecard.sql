-- One-row verdict over unlinked exposure and account variance.
WITH e AS ({unlinked_exposure}), v AS ({account_variance}),
ea AS (SELECT CAST(COUNT(*) AS BIGINT) AS unlinked_accounts,
              CAST(COALESCE(SUM(value_at_risk), 0) AS DECIMAL(38,2)) AS value_at_risk,
              CAST(COALESCE(SUM(closed_won_revenue), 0) AS DECIMAL(38,2)) AS won_revenue_at_risk,
              CAST(COUNT(*) FILTER (WHERE closed_won_deals > 0) AS BIGINT) AS unlinked_won_accounts FROM e),
va AS (SELECT CAST(COUNT(*) FILTER (WHERE flag = 'VARIANCE > 10%') AS BIGINT) AS variance_flags,
              CAST(COUNT(*) FILTER (WHERE flag = 'NO ERP ORDERS') AS BIGINT) AS no_erp_order_flags,
              CAST(COALESCE(SUM(CASE WHEN flag IN ('VARIANCE > 10%', 'NO ERP ORDERS') THEN abs(revenue_delta) END), 0)
                   AS DECIMAL(38,2)) AS flagged_delta FROM v)
SELECT ea.*, va.*,
       CASE WHEN unlinked_won_accounts > 0 OR no_erp_order_flags > 0 THEN 'FAIL'
            WHEN unlinked_accounts > 0 OR variance_flags > 0 THEN 'WARN' ELSE 'PASS' END AS overall
FROM ea, va
