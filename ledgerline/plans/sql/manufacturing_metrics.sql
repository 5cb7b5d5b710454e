-- Production metrics by plant and line.
SELECT plant_id, line_name, AVG(availability_pct * performance_pct * quality_pct) AS oee,
       AVG(availability_pct) AS availability, AVG(performance_pct) AS performance, AVG(quality_pct) AS quality,
       CAST(SUM(good_units_produced) AS BIGINT) AS throughput,
       CASE WHEN SUM(total_units_produced) = 0 THEN NULL
            ELSE SUM(scrapped_units)::DOUBLE / SUM(total_units_produced) * 100 END AS scrap_rate,
       CAST(SUM(downtime_minutes) AS BIGINT) AS total_downtime_minutes
FROM production GROUP BY plant_id, line_name
