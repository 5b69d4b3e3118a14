WITH members AS (
  SELECT host, 'domain' AS section, group_name, member_name FROM group_members
  WHERE contains(member_name, chr(92)) AND NOT starts_with(lower(member_name), 'nt')
  UNION ALL
  SELECT host, 'local' AS section, group_name, member_name FROM group_members
  WHERE NOT starts_with(lower(member_name), 'corp')
)
SELECT host, section, group_name, member_name, 'net.exe localgroup "' || group_name || '" "' || member_name || '" /add' AS statement FROM members
