WITH m AS (
  SELECT *, total_elapsed_time // execution_count AS a, total_worker_time // execution_count AS c,
    max_elapsed_time AS mx
  FROM query_stats
)
SELECT plan_handle, statement_start_offset, CASE WHEN mx >= a * 10 THEN 'outlier' WHEN mx >= 30000000 THEN 'very_slow'
    WHEN execution_count <= 3 AND a >= 5000000 THEN 'rare_expensive' WHEN a >= c * 5 THEN 'waiting' ELSE 'ok' END AS toxicity_reason FROM m
