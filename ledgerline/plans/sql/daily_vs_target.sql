-- Fourteen days of daily good units and OEE per line against 150 units.
SELECT plant_id, line_name, production_date, CAST(SUM(good_units_produced) AS BIGINT) AS good_units,
       AVG(availability_pct * performance_pct * quality_pct) * 100 AS oee_pct, CAST(150 AS BIGINT) AS target,
       SUM(good_units_produced) >= 150 AS meets_target
FROM production WHERE production_date BETWEEN DATE '2026-06-17' AND DATE '2026-06-30' GROUP BY 1, 2, 3
