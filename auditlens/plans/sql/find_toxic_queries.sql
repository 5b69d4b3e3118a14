WITH found AS (
  SELECT qs.*, st.text AS qry_text
  FROM query_stats qs JOIN sql_texts st ON qs.sql_handle = st.sql_handle
  WHERE (qs.query_hash = from_hex('9A3107C45E22B018') OR lower(st.text) LIKE '%ledger_entries%')
    AND st.text IS NOT NULL AND NOT lower(st.text) LIKE '%dm_exec_query_stats%'
),
kept AS (
  SELECT * FROM found f
  WHERE NOT EXISTS (SELECT 1 FROM exec_requests r WHERE r.session_id = 57 AND r.plan_handle = f.plan_handle)
),
m AS (
  SELECT *, total_elapsed_time // execution_count AS a, total_worker_time // execution_count AS c,
    max_elapsed_time AS mx
  FROM kept
)
SELECT plan_handle, query_hash, execution_count,
  CAST(CAST(max_elapsed_time AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS max_elapsed_sec,
  CAST(CAST(a AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_elapsed_sec,
  CAST(CAST(c AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_cpu_sec,
  total_logical_reads // execution_count AS avg_logical_reads,
  last_execution_time,
  CASE WHEN mx >= a * 10 THEN 'outlier' WHEN mx >= 30000000 THEN 'very_slow'
    WHEN execution_count <= 3 AND a >= 5000000 THEN 'rare_expensive' WHEN a >= c * 5 THEN 'waiting' ELSE 'ok' END AS toxicity_reason,
  CASE WHEN mx >= a * 5 THEN 'max_5x_avg' WHEN mx >= 10000000 THEN 'max_10s'
    WHEN execution_count <= 3 AND a >= 3000000 THEN 'rare_3s' ELSE '' END AS concern,
  CASE WHEN a > 0 AND c > 0 AND mx < a * 100000000 AND a < c * 100000000
      AND (CAST(mx AS HUGEINT) * 1000000000 // a + CAST(a AS HUGEINT) * 1000000000 // c + 5000000) // 10000000 < 10000000000
    THEN CAST(CAST((CAST(mx AS HUGEINT) * 1000000000 // a + CAST(a AS HUGEINT) * 1000000000 // c + 5000000) // 10000000 AS DECIMAL(38,0))
      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) END AS toxicity_score,
  'DBCC FREEPROCCACHE (' || left('0x' || hex(plan_handle), 100) || ');' AS free_proc_statement,
  qry_text
FROM m

ORDER BY toxicity_score DESC NULLS LAST
