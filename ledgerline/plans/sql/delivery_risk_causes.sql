WITH d AS (SELECT DISTINCT wo_id, unnest(deliveries) AS x FROM work_orders),
m AS (SELECT DISTINCT wo_id, unnest(materials) AS x FROM work_orders),
s AS (SELECT wo_id, count(*) AS n, sum(x.qty_short) AS qty,
             CASE WHEN count(*) = count(x.expected_resolution) THEN max(x.expected_resolution) END AS last_day
      FROM m WHERE x.qty_short > 0 GROUP BY wo_id)
SELECT w.wo_id, plant_id, x.promise_date, x.estimated_ship, x.risk_reason, date_diff('day', x.promise_date, x.estimated_ship) AS days_late,
       production_line, material_status, coalesce(n, 0) AS short_materials, coalesce(qty, 0)::BIGINT AS total_qty_short,
       last_day AS last_resolution, last_day <= x.promise_date AS covered_in_time
FROM work_orders w JOIN d USING (wo_id) LEFT JOIN s USING (wo_id) WHERE x.on_time = false
