SELECT * FROM (
SELECT 'null_host_name' AS reason, count(*) AS violations FROM trace_events WHERE host_name IS NULL
UNION ALL
SELECT 'null_start_time' AS reason, count(*) AS violations FROM trace_events WHERE start_time IS NULL
UNION ALL
SELECT 'null_database_name' AS reason, count(*) AS violations FROM trace_events WHERE database_name IS NULL
UNION ALL
SELECT 'null_database_id' AS reason, count(*) AS violations FROM trace_events WHERE database_id IS NULL
UNION ALL
SELECT 'long_host_name' AS reason, count(*) AS violations FROM trace_events WHERE length(host_name) > 30
UNION ALL
SELECT 'long_application_name' AS reason, count(*) AS violations FROM trace_events WHERE length(application_name) > 100
UNION ALL
SELECT 'long_login_name' AS reason, count(*) AS violations FROM trace_events WHERE length(login_name) > 255
UNION ALL
SELECT 'long_database_name' AS reason, count(*) AS violations FROM trace_events WHERE length(database_name) > 50
UNION ALL
SELECT 'long_text_data' AS reason, count(*) AS violations FROM trace_events WHERE length(text_data) > 1000
) t WHERE violations > 0
