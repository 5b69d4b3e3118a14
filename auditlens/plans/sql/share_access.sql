WITH RECURSIVE given AS (
  SELECT lower(rtrim(host, ' ')) AS hk, host, share_name, path, 'share' AS list, e.access_control_type AS type, lower(e.account_name) AS name
  FROM share_configs, unnest(share_permissions) u(e) WHERE NOT suffix(share_name, '$')
  UNION ALL
  SELECT lower(rtrim(host, ' ')), host, share_name, path, 'file', e.access_control_type, lower(e.identity)
  FROM share_configs, unnest(ntfs) u(e)
  WHERE NOT suffix(share_name, '$') AND coalesce(e.propagation_flags, '') NOT LIKE '%InheritOnly%'
    AND regexp_matches(e.rights, '(^|,)\s*(FullControl|Modify|ReadAndExecute|Read)\s*(,|$)')
),
entries AS (
  SELECT * REPLACE (CASE WHEN starts_with(name, 'builtin\') THEN name[9:] WHEN starts_with(name, hk || '\') THEN name[length(hk) + 2:] ELSE name END AS name)
  FROM given WHERE name IS NOT NULL AND type IS NOT NULL
),
raw_members AS (
  SELECT DISTINCT lower(rtrim(host, ' ')) AS hk, lower(group_name) AS g, lower(member_name) AS m FROM group_members
),
members AS (
  SELECT hk,
    CASE WHEN starts_with(g, 'builtin\') THEN g[9:] WHEN starts_with(g, hk || '\') THEN g[length(hk) + 2:] ELSE g END AS g,
    CASE WHEN starts_with(m, 'builtin\') THEN m[9:] WHEN starts_with(m, hk || '\') THEN m[length(hk) + 2:] ELSE m END AS m
  FROM raw_members
),
reach AS (
  SELECT DISTINCT hk, name AS start, name FROM entries
  UNION
  SELECT r.hk, r.start, m.m FROM reach r JOIN members m ON m.hk = r.hk AND m.g = r.name
),
covered AS (
  SELECT DISTINCT e.host, e.share_name, e.path, e.list, e.type, r.name AS account
  FROM entries e JOIN reach r ON r.hk = e.hk AND r.start = e.name
  WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.hk = r.hk AND m.g = r.name)
),
accounts AS (SELECT DISTINCT host, share_name, path, account FROM covered),
sides AS (
  SELECT a.*, c.list, c.type FROM accounts a JOIN covered c
    ON c.host = a.host AND c.share_name = a.share_name AND c.path IS NOT DISTINCT FROM a.path AND c.account IN (a.account, 'everyone')
)
SELECT host, share_name, path, account FROM sides GROUP BY ALL
HAVING bool_or(list = 'share' AND type = 'Allow') AND bool_or(list = 'file' AND type = 'Allow') AND NOT bool_or(type = 'Deny')
