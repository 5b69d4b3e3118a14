WITH m AS (
  SELECT *, total_elapsed_time // execution_count AS a, total_worker_time // execution_count AS c,
    max_elapsed_time AS mx
  FROM query_stats
)
SELECT plan_handle, statement_start_offset, CASE WHEN a > 0 AND c > 0 AND mx < a * 100000000 AND a < c * 100000000
      AND (CAST(mx AS HUGEINT) * 1000000000 // a + CAST(a AS HUGEINT) * 1000000000 // c + 5000000) // 10000000 < 10000000000
    THEN CAST(CAST((CAST(mx AS HUGEINT) * 1000000000 // a + CAST(a AS HUGEINT) * 1000000000 // c + 5000000) // 10000000 AS DECIMAL(38,0))
      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) END AS toxicity_score FROM m
