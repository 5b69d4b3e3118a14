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
copied AS (
  SELECT lower(rtrim(host, ' ')) AS host, lower(rtrim(name, ' ')) AS login FROM logins
  WHERE NOT is_disabled AND NOT is_system AND NOT lower(name) LIKE 'nt %'
),
clients AS (
  SELECT host, count(DISTINCT client) AS clients, max(hour) AS last_access FROM access
  WHERE client NOT IN ('monsrv01', host) AND db NOT IN ('dba_admin', 'audit_store') AND hour > TIMESTAMP '2024-01-15 00:00:00'
  GROUP BY host
)
SELECT source_fqdn, target_fqdn,
  (SELECT count(*) FROM local_users u WHERE enabled AND lower(rtrim(u.host, ' ')) = h.host) AS users,
  (SELECT count(*) FROM share_configs s WHERE NOT suffix(share_name, '$') AND lower(rtrim(s.host, ' ')) = h.host) AS shares,
  (SELECT count(*) FROM copied c WHERE c.host = h.host) AS logins,
  (SELECT count(*) FROM copied c WHERE c.host = h.host AND NOT EXISTS (
     SELECT 1 FROM access a WHERE a.host = c.host AND a.login = c.login AND a.hour > TIMESTAMP '2024-01-15 00:00:00')) AS stale_logins,
  coalesce(clients, 0) AS clients, last_access
FROM hosts h LEFT JOIN clients USING (host)
