-- Each run against the run named baseline, on the questions that both have a value for.
WITH t AS (SELECT DISTINCT * FROM agent_traces),
e AS (SELECT *, list_distinct(coalesce(ground_truth.expected_tools, [])) AS want, list_distinct(coalesce(tool_calls, [])) AS called FROM t),
v AS (
    SELECT run_name, question_id, 'tool_match' AS metric,
           CASE WHEN ground_truth IS NULL THEN NULL WHEN len(want) + len(called) = 0 THEN 1.0
                ELSE 2.0 * len(list_intersect(want, called)) / (len(want) + len(called)) END AS value FROM e
    UNION ALL SELECT run_name, question_id, 'success', CASE WHEN status = 'success' THEN 1.0 ELSE 0.0 END FROM e
    UNION ALL SELECT run_name, question_id, 'duration_ms', CAST(duration_ms AS DOUBLE) FROM e
), q AS (SELECT run_name, question_id, metric, avg(value) AS value FROM v GROUP BY ALL),
c AS (
    SELECT q.run_name, q.metric, b.value AS old, q.value AS new, q.value - b.value AS change
    FROM q LEFT JOIN q b ON b.run_name = 'baseline' AND b.metric = q.metric AND b.question_id = q.question_id
    WHERE q.run_name <> 'baseline'
), s AS (
    SELECT run_name, metric, count(change) AS questions, avg(old) FILTER (WHERE change IS NOT NULL) AS baseline_mean,
           avg(new) FILTER (WHERE change IS NOT NULL) AS candidate_mean, avg(change) AS difference,
           1.96 * stddev_samp(change) / sqrt(count(change)) AS margin FROM c GROUP BY ALL
)
SELECT run_name, metric, questions, baseline_mean, candidate_mean, difference, difference - margin AS low, difference + margin AS high,
       CASE WHEN difference - margin > 0 THEN CASE WHEN metric = 'duration_ms' THEN 'worse' ELSE 'better' END
            WHEN difference + margin < 0 THEN CASE WHEN metric = 'duration_ms' THEN 'better' ELSE 'worse' END ELSE 'unclear' END AS verdict
FROM s
