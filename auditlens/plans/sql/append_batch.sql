WITH audit AS (
  SELECT event_sequence, event_class, host_name,
    left(application_name, 100) AS application_name, left(login_name, 255) AS login_name,
    start_time, left(database_name, 50) AS database_name, database_id,
    left(text_data, 1000) AS text_data, trace_file,
    CAST(nullif(regexp_extract(trace_file, '(\d+)\.[tT][rR][cC]$', 1), '') AS BIGINT) AS batch_id
  FROM trace_events
  WHERE event_class = 114 AND database_id >= 5
    AND (application_name IS NULL OR NOT lower(application_name) LIKE 'sql server profiler%')
    AND host_name IS NOT NULL AND start_time IS NOT NULL AND database_name IS NOT NULL
    AND length(host_name) <= 30
)
SELECT row_number() OVER (ORDER BY batch_id, start_time, event_sequence) AS id,
  host_name, application_name, login_name, start_time, database_name, database_id, text_data, batch_id
FROM audit
