-- Accounts and won amount per onboarding status.
WITH s AS ({onboarding_status}), p AS (SELECT DISTINCT account_id, status, priority, won_amount FROM s)
SELECT status, priority, CAST(COUNT(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(SUM(won_amount) AS DECIMAL(28,2)) AS won_amount
FROM p GROUP BY status, priority
