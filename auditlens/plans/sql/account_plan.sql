SELECT host, name, 'net.exe user ' || name || ' <password> /add' AS statement FROM local_users WHERE enabled
