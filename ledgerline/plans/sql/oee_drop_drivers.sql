WITH r AS (SELECT *, availability_pct * performance_pct * quality_pct * 100 AS oee,
                  date_diff('day', production_date, max(production_date) OVER (PARTITION BY plant_id)) AS age FROM production),
w AS (SELECT plant_id, line_name, oee, availability_pct AS a, performance_pct AS p, quality_pct AS q, age <= 6 AS cur FROM r
      WHERE oee IS NOT NULL AND age <= 13),
t AS (SELECT plant_id, count(*) FILTER (WHERE cur) AS n1, count(*) FILTER (WHERE NOT cur) AS n0, avg(oee) FILTER (WHERE NOT cur) AS before
      FROM w GROUP BY plant_id),
l AS (SELECT plant_id, line_name, count(*) FILTER (WHERE cur) AS c1, count(*) FILTER (WHERE NOT cur) AS c0,
             avg(oee) FILTER (WHERE cur) AS o1, avg(oee) FILTER (WHERE NOT cur) AS o0,
             (avg(a) FILTER (WHERE cur) - avg(a) FILTER (WHERE NOT cur)) * 100 AS da,
             (avg(p) FILTER (WHERE cur) - avg(p) FILTER (WHERE NOT cur)) * 100 AS dp,
             (avg(q) FILTER (WHERE cur) - avg(q) FILTER (WHERE NOT cur)) * 100 AS dq
      FROM w GROUP BY plant_id, line_name)
SELECT plant_id, line_name, o1 AS oee_current, o0 AS oee_previous,
       coalesce(c1 / n1 * (o1 - before), 0) - coalesce(c0 / n0 * (o0 - before), 0) AS contribution,
       da AS availability_change, dp AS performance_change, dq AS quality_change,
       CASE WHEN da <= dp AND da <= dq THEN 'availability' WHEN dp <= dq THEN 'performance' WHEN dq IS NOT NULL THEN 'quality' END AS main_factor
FROM l JOIN t USING (plant_id) WHERE n1 > 0 AND n0 > 0
