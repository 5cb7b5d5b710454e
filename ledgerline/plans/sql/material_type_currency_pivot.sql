-- Line value per material type pivoted by main currency.
WITH ol AS ({order_lines_enriched}),
p AS (SELECT material_type,
             CAST(COALESCE(SUM(line_total) FILTER (WHERE currency = 'USD'), 0) AS DECIMAL(35,5)) AS usd,
             CAST(COALESCE(SUM(line_total) FILTER (WHERE currency = 'EUR'), 0) AS DECIMAL(35,5)) AS eur,
             CAST(COALESCE(SUM(line_total) FILTER (WHERE currency = 'JPY'), 0) AS DECIMAL(35,5)) AS jpy,
             CAST(COALESCE(SUM(line_total) FILTER (WHERE currency = 'CNY'), 0) AS DECIMAL(35,5)) AS cny,
             CAST(COALESCE(SUM(line_total) FILTER (WHERE currency IS NULL
                  OR currency NOT IN ('USD', 'EUR', 'JPY', 'CNY')), 0) AS DECIMAL(35,5)) AS other
      FROM ol GROUP BY material_type)
SELECT *, CAST(usd + eur + jpy + cny + other AS DECIMAL(38,5)) AS total FROM p
