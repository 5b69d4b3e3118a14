SELECT host, min(target_path) AS target_path, arg_max(e.identity, e.seq) AS identity, e.access_control_type AS access_control_type,
  arg_max(e.rights, e.seq) AS rights, arg_max(e.inheritance_flags, e.seq) AS inheritance_flags,
  arg_max(e.propagation_flags, e.seq) AS propagation_flags
FROM (
  SELECT host, CASE WHEN lower(left(path, 2)) = 'e:' THEN 'F:' || substr(path, 3) ELSE path END AS target_path, unnest(ntfs) AS e FROM share_configs
  WHERE NOT ends_with(share_name, '$') AND path IS NOT NULL
) t
GROUP BY host, lower(target_path), lower(e.identity), e.access_control_type
