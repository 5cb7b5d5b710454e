-- Seven-day mean availability per line, banded.
WITH u AS (SELECT plant_id, line_name, AVG(availability_pct) * 100 AS utilization_pct
           FROM production WHERE production_date >= DATE '2026-06-23' GROUP BY 1, 2)
SELECT *, CASE WHEN utilization_pct >= 80 THEN 'High' WHEN utilization_pct >= 60 THEN 'Medium' ELSE 'Low' END AS band
FROM u
