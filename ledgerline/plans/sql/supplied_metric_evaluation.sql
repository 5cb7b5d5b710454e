WITH t AS (SELECT DISTINCT * FROM agent_traces),
k AS (SELECT *, list_distinct(coalesce(ground_truth.expected_tools, [])) AS e, list_distinct(coalesce(tool_calls, [])) AS c FROM t),
s AS (SELECT *, CASE WHEN ground_truth IS NULL THEN NULL WHEN len(e) + len(c) = 0 THEN 1.0
                     ELSE 2 * len(list_intersect(e, c)) / (len(e) + len(c)) END::DOUBLE AS score FROM k)
SELECT trace_id, run_name, question_id, attempt, score, avg(score) OVER (PARTITION BY run_name) AS run_score FROM s
