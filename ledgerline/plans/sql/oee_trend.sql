-- Weekly OEE per plant over eight weeks to 2026-06-30 against 85 percent.
SELECT plant_id, CAST(date_trunc('week', production_date) AS DATE) AS week_start,
       round(AVG(availability_pct * performance_pct * quality_pct) * 100, 1) AS oee_pct,
       round(AVG(availability_pct * performance_pct * quality_pct) * 100, 1) < 85 AS below_target
FROM production WHERE production_date >= DATE '2026-05-05' GROUP BY 1, 2
