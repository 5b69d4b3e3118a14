SELECT min(host) AS host, count(*) FILTER (WHERE t = 'u') AS in_users, count(*) FILTER (WHERE t = 'g') AS in_groups,
  count(*) FILTER (WHERE t = 's') AS in_shares, count(*) FILTER (WHERE t = 'l') AS in_logins
FROM (
  SELECT host, 'u' AS t FROM local_users UNION ALL SELECT host, 'g' FROM group_members
  UNION ALL SELECT host, 's' FROM share_configs UNION ALL SELECT host, 'l' FROM logins
) h
WHERE lower(host) NOT IN (SELECT lower(split_part(source_fqdn, '.', 1)) FROM host_map)
GROUP BY lower(host)
