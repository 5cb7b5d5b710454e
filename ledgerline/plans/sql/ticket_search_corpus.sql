-- Latest version of every ticket with one labelled search text.
WITH t AS (SELECT DISTINCT * FROM support_tickets),
v AS (SELECT ticket_id, COUNT(DISTINCT received_at) AS versions, MAX(received_at) AS latest FROM t GROUP BY 1)
SELECT t.ticket_id, t.received_at, t.customer_name, t.customer_account_tier,
       'Customer: ' || COALESCE(t.customer_name, '') || chr(10) || 'Tier: ' || COALESCE(t.customer_account_tier, 'none')
         || chr(10) || 'Ticket: ' || COALESCE(t.ticket_text, '') AS search_text,
       CAST(v.versions AS BIGINT) AS versions
FROM t JOIN v ON t.ticket_id = v.ticket_id AND t.received_at = v.latest
