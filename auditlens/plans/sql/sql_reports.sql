SELECT c.name AS database_name, CAST(t.start_time AS DATE) AS day, count(*) AS hits, 'MONSRV01' AS monitoring_server
FROM trace_events t JOIN database_catalog c ON lower(rtrim(c.name, ' ')) = lower(rtrim(t.database_name, ' '))
WHERE t.event_class = 114 AND t.database_id >= 5 AND length(t.host_name) <= 30
  AND (t.application_name IS NULL OR NOT lower(t.application_name) LIKE 'sql server profiler%')
  AND date_trunc('hour', t.start_time) BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2025-01-14 00:00:00'
GROUP BY ALL
