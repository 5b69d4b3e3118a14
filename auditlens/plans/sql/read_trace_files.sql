SELECT * FROM trace_events
