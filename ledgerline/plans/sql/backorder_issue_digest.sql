WITH v AS (SELECT order_id, sum(x.total_amount) AS value FROM (SELECT DISTINCT order_id, unnest(lines) AS x FROM sales_orders) GROUP BY order_id),
n AS (SELECT order_id, x.* FROM (SELECT DISTINCT order_id, unnest(notes) AS x FROM sales_orders)),
c AS (SELECT order_id, count(*) FILTER (WHERE note_type = 'issue') AS i, count(*) FILTER (WHERE note_type = 'escalation') AS e,
             count(*) FILTER (WHERE note_type = 'resolution') AS r FROM n GROUP BY order_id),
p AS (SELECT order_id, note_content FROM n WHERE note_type IN ('issue', 'escalation')
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY note_number DESC) = 1)
SELECT o.order_id, customer_name, region, priority, order_date, coalesce(value, 0) AS order_value, coalesce(i, 0) AS issue_notes,
       coalesce(e, 0) AS escalation_notes, coalesce(r, 0) AS resolution_notes, note_content AS latest_problem
FROM sales_orders o LEFT JOIN v USING (order_id) LEFT JOIN c USING (order_id) LEFT JOIN p USING (order_id)
WHERE status = 'backordered'
