WITH m AS (
  SELECT *, total_elapsed_time // execution_count AS a, total_worker_time // execution_count AS c,
    max_elapsed_time AS mx
  FROM query_stats
)
SELECT plan_handle, statement_start_offset, CASE WHEN mx >= a * 5 THEN 'max_5x_avg' WHEN mx >= 10000000 THEN 'max_10s'
    WHEN execution_count <= 3 AND a >= 3000000 THEN 'rare_3s' ELSE '' END AS concern FROM m
