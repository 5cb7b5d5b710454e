-- Metering rows above twice their warehouse's 30-day mean, as of 2024-01-30.
WITH r AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
           AND ts >= TIMESTAMP '2023-12-31 00:00:00'),
m AS (SELECT *, AVG(value) OVER (PARTITION BY user_id) AS mean_credits FROM r)
SELECT user_id AS warehouse, ts AS start_time, event_id, value AS credits, mean_credits, value / mean_credits AS multiplier
FROM m WHERE mean_credits <> 0 AND value > 2.0 * mean_credits
