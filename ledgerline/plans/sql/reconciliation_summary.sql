-- One-row summary of the default reconciliation run.
WITH r AS ({revenue_reconciliation})
SELECT CAST(COUNT(DISTINCT customer_number) AS BIGINT) AS customers_analysed,
       CAST(COUNT(DISTINCT customer_number) - COUNT(DISTINCT CASE WHEN is_flagged THEN customer_number END) AS BIGINT) AS customers_matched,
       CAST(COUNT(DISTINCT CASE WHEN is_flagged THEN customer_number END) AS BIGINT) AS customers_flagged,
       CAST(COUNT(DISTINCT CASE WHEN data_source IN ('ERP Only', 'CRM Only') THEN customer_number END) AS BIGINT) AS customers_one_system,
       CAST(COALESCE(SUM(CASE WHEN is_flagged THEN abs(revenue_variance) END), 0) AS DECIMAL(38,5)) AS unreconciled_amount,
       CASE WHEN COUNT(DISTINCT customer_number) = 0 THEN NULL
            ELSE (COUNT(DISTINCT customer_number) - COUNT(DISTINCT CASE WHEN is_flagged THEN customer_number END))::DOUBLE
                 / COUNT(DISTINCT customer_number) END AS match_rate
FROM r
