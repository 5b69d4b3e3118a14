WITH members AS (
  SELECT host, 'domain' AS section, group_name, member_name FROM group_members
  WHERE contains(member_name, chr(92)) AND NOT starts_with(lower(member_name), 'nt')
  UNION ALL
  SELECT host, 'local' AS section, group_name, member_name FROM group_members
  WHERE NOT starts_with(lower(member_name), 'corp')
),
targets AS (
  SELECT lower(split_part(source_fqdn, '.', 1)) AS host_key, split_part(target_fqdn, '.', 1) AS target_host,
    target_fqdn, target_domain
  FROM host_map
)
SELECT host, target_host, section, group_name,
  regexp_replace(member_name, '(?i)(^|[^\pL\pN-])' || regexp_escape(p.host) || '([^\pL\pN-]|$)', '\1' || p.target_host || '\2', 'g') AS member_name,
  regexp_replace(statement, '(?i)(^|[^\pL\pN-])' || regexp_escape(p.host) || '([^\pL\pN-]|$)', '\1' || p.target_host || '\2', 'g') AS statement
FROM (
  SELECT u.*, t.target_host FROM (
    SELECT host, 'users' AS section, CAST(NULL AS VARCHAR) AS group_name, name AS member_name,
      'net.exe user ' || name || ' <password> /add' AS statement
    FROM local_users WHERE enabled
    UNION ALL
    SELECT host, section, group_name, member_name, 'net.exe localgroup "' || group_name || '" "' || member_name || '" /add' AS statement FROM members
  ) u JOIN targets t ON lower(u.host) = t.host_key
) p
