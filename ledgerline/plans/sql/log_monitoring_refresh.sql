WITH kept AS ({log_level_filter}), alerts AS ({cost_spikes}),
r AS (SELECT CAST(ts AS DATE) AS event_day, count(*) AS records FROM events GROUP BY ALL),
k AS (SELECT CAST(ts AS DATE) AS event_day, count(*) AS kept_records, count(*) FILTER (WHERE severity = 'ERROR') AS error_records,
             count(DISTINCT user_id) FILTER (WHERE severity = 'ERROR') AS emitters_with_errors FROM kept GROUP BY ALL),
a AS (SELECT CAST(start_time AS DATE) AS event_day, count(*) AS cost_alerts FROM alerts GROUP BY ALL)
SELECT r.event_day, records, coalesce(kept_records, 0) AS kept_records, coalesce(error_records, 0) AS error_records,
       coalesce(emitters_with_errors, 0) AS emitters_with_errors, error_records / kept_records AS error_share, coalesce(cost_alerts, 0) AS cost_alerts
FROM r LEFT JOIN k ON r.event_day IS NOT DISTINCT FROM k.event_day LEFT JOIN a ON r.event_day IS NOT DISTINCT FROM a.event_day
