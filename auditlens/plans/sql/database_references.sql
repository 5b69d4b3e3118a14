SELECT c.name AS database_name, q.plan_handle, q.statement_start_offset, q.query_hash, q.execution_count,
  q.last_execution_time, t.text AS qry_text
FROM (SELECT DISTINCT name FROM database_catalog WHERE lower(name) NOT IN ('master', 'model', 'msdb', 'tempdb')) c
JOIN sql_texts t ON lower(t.text) LIKE '%' || lower(c.name) || '%'
JOIN query_stats q USING (sql_handle)
WHERE NOT lower(t.text) LIKE '%dm_exec_query_stats%'
