SELECT host, name FROM logins WHERE NOT is_disabled AND NOT is_system AND NOT starts_with(lower(name), 'nt ')
