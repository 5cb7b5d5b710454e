-- Distinct plant and line combinations with their row counts.
SELECT plant_id, plant_name, line_name, CAST(COUNT(*) AS BIGINT) AS row_count
FROM production GROUP BY ALL
