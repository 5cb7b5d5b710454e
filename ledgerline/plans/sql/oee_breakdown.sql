-- Last week's mean availability, performance, quality and OEE per plant.
SELECT plant_id, round(AVG(availability_pct) * 100, 1) AS avg_availability,
       round(AVG(performance_pct) * 100, 1) AS avg_performance, round(AVG(quality_pct) * 100, 1) AS avg_quality,
       round(AVG(availability_pct * performance_pct * quality_pct) * 100, 1) AS oee
FROM production WHERE production_date >= DATE '2026-06-23' GROUP BY plant_id
