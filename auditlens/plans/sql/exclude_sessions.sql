SELECT * FROM query_stats qs
WHERE NOT EXISTS (SELECT 1 FROM exec_requests r WHERE r.session_id = 57 AND r.plan_handle = qs.plan_handle)
