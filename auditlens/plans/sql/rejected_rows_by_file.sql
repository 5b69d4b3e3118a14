SELECT trace_file, CAST(nullif(regexp_extract(trace_file, '(\d+)\.[tT][rR][cC]$', 1), '') AS BIGINT) AS batch_id,
  'long_host_name' AS reason, count(*) AS rejected
FROM trace_events
WHERE event_class = 114 AND database_id >= 5
  AND (application_name IS NULL OR NOT lower(application_name) LIKE 'sql server profiler%')
  AND host_name IS NOT NULL AND start_time IS NOT NULL AND database_name IS NOT NULL
  AND length(host_name) > 30
GROUP BY trace_file
