SELECT event_sequence, event_class, host_name, left(application_name, 100) AS application_name,
  left(login_name, 255) AS login_name, start_time, left(database_name, 50) AS database_name,
  database_id, left(text_data, 1000) AS text_data, trace_file
FROM trace_events
WHERE host_name IS NOT NULL AND start_time IS NOT NULL AND database_name IS NOT NULL
