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
),
summary AS (
  SELECT date_trunc('hour', start_time) AS date_hour,
    min(database_name) AS database_name, min(host_name) AS host_name,
    min(lg) AS login_name, min(app) AS application_name, count(*) AS hits
  FROM (SELECT *, right(coalesce(login_name, ''), 40) AS lg, coalesce(application_name, '') AS app FROM audit) a
  GROUP BY date_trunc('hour', start_time), lower(rtrim(database_name, ' ')), lower(rtrim(host_name, ' ')),
    lower(rtrim(lg, ' ')), lower(rtrim(app, ' '))
),
legit AS (
  SELECT * FROM summary
  WHERE lower(rtrim(database_name, ' ')) NOT IN ('dba_admin', 'audit_store')
    AND lower(rtrim(host_name, ' ')) NOT IN ('monsrv01', 'sqlprd01')
),
rules AS (
  SELECT lower(trim(kind)) AS kind, pattern,
    lower(rtrim(pattern, ' ')) AS eq_key,
    array_to_string(list_transform(regexp_extract_all(lower(pattern), '\[\^?[^\]]+\]|.'), lambda t:
      CASE WHEN t = '%' THEN '.*'
           WHEN t = '_' THEN '.'
           WHEN length(t) > 2 AND t[1] = '[' AND t[2] = '^' AND length(t) > 3
             THEN '[^' || replace(replace(t[3:-2], '\', '\\'), '[', '\[') || ']'
           WHEN length(t) > 2 AND t[1] = '['
             THEN '[' || replace(replace(t[2:-2], '\', '\\'), '[', '\[') || ']'
           WHEN regexp_matches(t, '^[A-Za-z0-9 ]$') THEN t
           WHEN ascii(t) < 128 THEN '\' || t
           ELSE t END), '') AS rx
  FROM ignore_rules
),
ignored AS (
  SELECT s.* FROM legit s
  WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE r.kind = 'database' AND r.eq_key = lower(rtrim(s.database_name, ' ')))
    AND NOT EXISTS (SELECT 1 FROM rules r WHERE r.kind = 'host' AND r.eq_key = lower(rtrim(s.host_name, ' ')))
    AND NOT EXISTS (SELECT 1 FROM rules r WHERE r.kind = 'login' AND regexp_full_match(lower(rtrim(s.login_name, ' ')), r.rx, 's'))
    AND NOT EXISTS (SELECT 1 FROM rules r WHERE r.kind = 'app' AND regexp_full_match(lower(rtrim(s.application_name, ' ')), r.rx, 's'))
)
SELECT min(database_name) AS database_name, min(host_name) AS host_name, min(login_name) AS login_name,
  min(application_name) AS application_name, max(date_hour) AS last_access, max(hits) AS peak_hourly_hits
FROM ignored
WHERE date_hour > TIMESTAMP '2024-01-15 00:00:00' AND lower(rtrim(database_name, ' ')) LIKE 're%'
GROUP BY lower(rtrim(database_name, ' ')), lower(rtrim(host_name, ' ')), lower(rtrim(login_name, ' ')),
  lower(rtrim(application_name, ' '))
ORDER BY lower(rtrim(min(database_name), ' ')), lower(rtrim(min(host_name), ' ')), lower(rtrim(min(login_name), ' '))
