-- Daily record counts and value totals per record type.
SELECT CAST(ts AS DATE) AS event_day, event_type, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_emitters, SUM(value) AS value_sum
FROM events GROUP BY 1, 2
