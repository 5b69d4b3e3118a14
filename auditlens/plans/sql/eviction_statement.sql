SELECT plan_handle, statement_start_offset, 'DBCC FREEPROCCACHE (' || left('0x' || hex(plan_handle), 100) || ');' AS free_proc_statement FROM query_stats
