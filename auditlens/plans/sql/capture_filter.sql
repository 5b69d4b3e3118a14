SELECT * FROM trace_events
WHERE event_class = 114 AND database_id >= 5
  AND (application_name IS NULL OR NOT lower(application_name) LIKE 'sql server profiler%')
