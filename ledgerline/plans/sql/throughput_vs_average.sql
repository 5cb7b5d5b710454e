-- Weekly good units per line against the mean of the four calendar weeks before.
WITH w AS (SELECT plant_id, line_name, CAST(date_trunc('week', production_date) AS DATE) AS week_start,
                  CAST(SUM(good_units_produced) AS BIGINT) AS throughput FROM production GROUP BY 1, 2, 3)
SELECT plant_id, line_name, week_start, throughput, avg_prev4,
       CASE WHEN avg_prev4 = 0 THEN NULL ELSE throughput / avg_prev4 END AS ratio
FROM (SELECT a.plant_id, a.line_name, a.week_start, a.throughput,
       (SELECT AVG(b.throughput) FROM w b WHERE b.plant_id = a.plant_id AND b.line_name = a.line_name
          AND b.week_start BETWEEN a.week_start - INTERVAL 28 DAY AND a.week_start - INTERVAL 7 DAY)::DOUBLE AS avg_prev4
FROM w a)
