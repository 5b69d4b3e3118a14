WITH RECURSIVE access AS (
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
links AS (
  SELECT DISTINCT host AS a, client AS b FROM access
  WHERE hour > TIMESTAMP '2024-01-15 00:00:00' AND host IN (SELECT host FROM hosts) AND client IN (SELECT host FROM hosts)
),
reach AS (
  SELECT DISTINCT host, host AS other FROM hosts
  UNION
  SELECT r.host, CASE WHEN l.a = r.other THEN l.b ELSE l.a END
  FROM reach r JOIN links l ON r.other IN (l.a, l.b)
),
named AS (SELECT host, min(other) AS group_name FROM reach GROUP BY host)
SELECT source_fqdn, target_fqdn, group_name, count(*) OVER (PARTITION BY group_name) AS group_hosts
FROM hosts JOIN named USING (host)
