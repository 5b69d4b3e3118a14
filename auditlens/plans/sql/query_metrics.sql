SELECT plan_handle, statement_start_offset, query_hash, execution_count,
  CAST(CAST(total_elapsed_time AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS total_elapsed_sec,
  CAST(CAST(max_elapsed_time AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS max_elapsed_sec,
  CAST(CAST(min_elapsed_time AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS min_elapsed_sec,
  CAST(CAST(total_elapsed_time // nullif(execution_count, 0) AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_elapsed_sec,
  CAST(CAST(total_worker_time AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS total_cpu_sec,
  CAST(CAST(total_worker_time // nullif(execution_count, 0) AS DECIMAL(38,6)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS avg_cpu_sec,
  total_logical_reads // nullif(execution_count, 0) AS avg_logical_reads,
  last_execution_time
FROM query_stats
