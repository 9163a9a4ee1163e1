-- The raw values of the timed sessions, as text.
SELECT row_id, column_name, text,
       text IS NOT NULL
       AND NOT (text IN ('nan', '-nan') AND column_name IN ('src_bytes', 'dst_bytes', 'byte_ratio',
         'retry_rate')) AS present
FROM (
  SELECT row_id, COLUMNS(* EXCLUDE (row_id, file_id, created_text, start_text, stop_text, label))::VARCHAR
  FROM net_sessions WHERE row_id IN (SELECT row_id FROM @timed_sessions))
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
