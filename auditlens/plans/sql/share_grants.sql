SELECT host, share_name, CASE WHEN lower(left(path, 2)) = 'e:' THEN 'F:' || substr(path, 3) ELSE path END AS target_path, description,
  u.p.seq AS seq, u.p.account_name AS account_name, u.p.access_right AS access_right, u.p.access_control_type AS access_control_type
FROM share_configs s
LEFT JOIN LATERAL (SELECT unnest(s.share_permissions) AS p) u ON true
WHERE NOT ends_with(share_name, '$')
