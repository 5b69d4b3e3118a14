WITH access AS (
  SELECT lower(rtrim(instance_host, ' ')) AS host, lower(rtrim(host_name, ' ')) AS client, login_name,
    lower(rtrim(login_name, ' ')) AS login, lower(rtrim(database_name, ' ')) AS db, date_trunc('hour', start_time) AS hour
  FROM instance_trace_events
  WHERE event_class = 114 AND database_id >= 5 AND host_name IS NOT NULL AND start_time IS NOT NULL
    AND database_name IS NOT NULL AND length(host_name) <= 30
    AND (application_name IS NULL OR NOT lower(application_name) LIKE 'sql server profiler%')
),
hosts AS (
  SELECT source_fqdn, target_fqdn, lower(rtrim(split_part(source_fqdn, '.', 1), ' ')) AS host FROM host_map
),
used AS (
  SELECT host, login, min(login_name) AS login_name, max(hour) AS last_access, count(*) AS hits
  FROM access
  WHERE hour > TIMESTAMP '2024-01-15 00:00:00' AND login <> '' AND NOT lower(login_name) LIKE 'nt %'
  GROUP BY host, login
),
known AS (
  SELECT lower(rtrim(host, ' ')) AS host, lower(rtrim(name, ' ')) AS login, bool_or(NOT is_disabled OR is_system) AS stays
  FROM logins GROUP BY ALL
)
SELECT source_fqdn, target_fqdn, login_name, stays IS NOT NULL AS disabled, last_access, hits
FROM hosts JOIN used USING (host) LEFT JOIN known USING (host, login)
WHERE NOT coalesce(stays, false)
