SELECT trace_file, CAST(nullif(regexp_extract(trace_file, '(\d+)\.[tT][rR][cC]$', 1), '') AS BIGINT) AS batch_id,
  count(*) AS rows_read,
  count(*) FILTER (WHERE cap AND length(host_name) <= 30) AS rows_imported,
  count(*) FILTER (WHERE cap AND length(host_name) > 30) AS rows_rejected
FROM (
  SELECT *, coalesce(event_class = 114 AND database_id >= 5
      AND (application_name IS NULL OR NOT lower(application_name) LIKE 'sql server profiler%')
      AND host_name IS NOT NULL AND start_time IS NOT NULL AND database_name IS NOT NULL, false) AS cap
  FROM trace_events
) t
GROUP BY trace_file
