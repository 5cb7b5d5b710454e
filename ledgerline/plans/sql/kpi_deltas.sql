-- Latest week against the week before per plant, plus open issues.
WITH p AS (SELECT *, MAX(production_date) OVER (PARTITION BY plant_id) AS latest_date FROM production),
a AS (SELECT plant_id, latest_date,
             AVG(CASE WHEN production_date BETWEEN latest_date - 6 AND latest_date
                      THEN availability_pct * performance_pct * quality_pct * 100 END) AS oee_current,
             AVG(CASE WHEN production_date BETWEEN latest_date - 13 AND latest_date - 7
                      THEN availability_pct * performance_pct * quality_pct * 100 END) AS oee_previous,
             COUNT(*) FILTER (WHERE production_date BETWEEN latest_date - 13 AND latest_date - 7) AS prev_rows,
             SUM(good_units_produced) FILTER (WHERE production_date BETWEEN latest_date - 6 AND latest_date) AS cu,
             COUNT(DISTINCT production_date) FILTER (WHERE production_date BETWEEN latest_date - 6 AND latest_date) AS cd,
             SUM(good_units_produced) FILTER (WHERE production_date BETWEEN latest_date - 13 AND latest_date - 7) AS pu,
             COUNT(DISTINCT production_date) FILTER (WHERE production_date BETWEEN latest_date - 13 AND latest_date - 7) AS pd
      FROM p GROUP BY plant_id, latest_date),
b AS (SELECT *, CAST(CASE WHEN cd = 0 THEN 0 ELSE floor(cu::DOUBLE / cd) END AS BIGINT) AS throughput_current,
             CAST(CASE WHEN pd = 0 THEN 0 ELSE floor(pu::DOUBLE / pd) END AS BIGINT) AS throughput_previous FROM a),
o AS (SELECT plant_id, COUNT(*) AS n FROM plant_issues WHERE status = 'Open' GROUP BY plant_id)
SELECT b.plant_id, latest_date, oee_current, oee_previous,
       CASE WHEN prev_rows = 0 THEN 0.0 ELSE oee_current - oee_previous END AS oee_delta,
       throughput_current, throughput_previous, throughput_current - throughput_previous AS throughput_delta,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS open_issues
FROM b LEFT JOIN o ON b.plant_id = o.plant_id
