-- The most recent won deal of every account.
WITH w AS (SELECT DISTINCT * FROM crm_opportunities WHERE stage_name = 'Closed Won' AND account_id IS NOT NULL)
SELECT account_id, id AS opportunity_id, close_date, amount,
       CAST(COUNT(*) OVER (PARTITION BY account_id) AS BIGINT) AS won_deals
FROM w QUALIFY row_number() OVER (PARTITION BY account_id
                                  ORDER BY close_date DESC NULLS LAST, amount DESC NULLS LAST, id) = 1
