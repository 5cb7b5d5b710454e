-- Last week's OEE, good units and downtime per line (as of 2026-06-30).
SELECT plant_id, line_name, round(AVG(availability_pct * performance_pct * quality_pct) * 100, 1) AS oee_pct,
       CAST(SUM(good_units_produced) AS BIGINT) AS weekly_throughput,
       CAST(SUM(downtime_minutes) AS BIGINT) AS total_downtime_min
FROM production WHERE production_date >= DATE '2026-06-23' GROUP BY plant_id, line_name
