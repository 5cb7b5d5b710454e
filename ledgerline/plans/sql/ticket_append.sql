SELECT ticket_id, CASE WHEN early THEN received_at ELSE TIMESTAMP '2026-07-01' END AS received_at, customer_name,
       CASE WHEN early THEN customer_account_tier END AS customer_account_tier, ticket_text
FROM (SELECT *, coalesce(received_at < TIMESTAMP '2026-04-01', false) AS early FROM support_tickets)
