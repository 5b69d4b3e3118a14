WITH found AS (
  SELECT qs.*, st.text AS qry_text
  FROM query_stats qs JOIN sql_texts st ON qs.sql_handle = st.sql_handle
  WHERE (qs.query_hash = from_hex('9A3107C45E22B018'))
    AND st.text IS NOT NULL AND NOT lower(st.text) LIKE '%dm_exec_query_stats%'
)
SELECT * FROM found
