-- Every feature of every session before scaling, encoded as the sessions of "train" decide.
WITH kept AS (SELECT column_name FROM @column_presence WHERE kept),
cells AS (
  SELECT *, coalesce(text, CASE WHEN column_name LIKE '%flags' THEN '' ELSE 'nan' END) AS category
  FROM @session_cells SEMI JOIN kept USING (column_name)),
codes AS (
  SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY category) AS code
  FROM cells SEMI JOIN train USING (row_id) GROUP BY column_name, category),
features AS (
  SELECT row_id, column_name AS feature, 0 AS stage,
         list_position(['src_bytes', 'dst_bytes', 'src_payload_text', 'dst_payload_text', 'direction',
                        'protocol_name', 'byte_ratio', 'retry_rate'], column_name) AS place,
         CASE WHEN column_name IN ('src_bytes', 'dst_bytes', 'byte_ratio', 'retry_rate') THEN text::DOUBLE
              ELSE coalesce(code, 0) END AS x
  FROM cells LEFT JOIN codes USING (column_name, category) WHERE place IS NOT NULL
  UNION ALL SELECT row_id, 'duration_minutes', 1, 0, duration_minutes FROM @timed_sessions
  UNION ALL
  SELECT row_id, column_name || '_' || codes.category, 2 + (column_name = 'dst_flags')::INT, code,
         (cells.category = codes.category)::INT
  FROM cells JOIN codes USING (column_name)
  WHERE column_name LIKE '%flags' AND (SELECT count(*) FROM kept WHERE column_name LIKE '%flags') = 2
  UNION ALL
  SELECT row_id, replace(column_name, 'b64', 'length'), 4, (column_name LIKE 'dst%')::INT, length(category)
  FROM cells WHERE column_name LIKE '%b64' AND 'src_payload_b64' IN (FROM kept))
SELECT row_id, feature, (dense_rank() OVER (ORDER BY stage, place) - 1)::INT AS position, x FROM features
