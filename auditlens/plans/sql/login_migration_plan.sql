WITH targets AS (
  SELECT lower(split_part(source_fqdn, '.', 1)) AS host_key, split_part(target_fqdn, '.', 1) AS target_host,
    target_fqdn, target_domain
  FROM host_map
)
SELECT l.host, l.name, t.target_fqdn, CASE WHEN ends_with(lower(t.target_domain), 'corp.example') THEN replace(replace(l.name, 'CORPTEST' || chr(92), 'CORP' || chr(92)), '.UAT', '2') ELSE l.name END AS target_name
FROM logins l JOIN targets t ON lower(l.host) = t.host_key
WHERE NOT l.is_disabled AND NOT l.is_system AND NOT starts_with(lower(l.name), 'nt ')
