SELECT host, share_name, path, description, list_sort(share_permissions) AS share_permissions, list_sort(ntfs) AS ntfs
FROM share_configs WHERE NOT ends_with(share_name, '$')
