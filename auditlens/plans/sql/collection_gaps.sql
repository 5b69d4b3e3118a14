WITH seen AS (
  SELECT 'hours' AS kind, date_diff('hour', TIMESTAMP '1970-01-01', date_trunc('hour', start_time)) AS n
  FROM trace_events WHERE start_time IS NOT NULL
  UNION
  SELECT 'files', try_cast(regexp_extract(trace_file, '(\d+)\.[tT][rR][cC]$', 1) AS BIGINT) FROM trace_events
),
gaps AS (
  SELECT kind, n + 1 AS first, lead(n) OVER (PARTITION BY kind ORDER BY n) - 1 AS last FROM seen WHERE n IS NOT NULL
)
SELECT kind,
  CASE WHEN kind = 'hours' THEN TIMESTAMP '1970-01-01' + to_hours(first) END AS first_hour,
  CASE WHEN kind = 'hours' THEN TIMESTAMP '1970-01-01' + to_hours(last) END AS last_hour,
  CASE WHEN kind = 'files' THEN first END AS first_file,
  CASE WHEN kind = 'files' THEN last END AS last_file,
  last - first + 1 AS missing
FROM gaps WHERE last >= first
