WITH dated AS (
  SELECT file_id, file_name, TRY_CAST(regexp_extract(file_name, 'Jun(\d\d?)', 1) AS INT) AS day_number
  FROM session_files WHERE file_name ILIKE '%.csv'),
ranked AS (SELECT *, (row_number() OVER (ORDER BY day_number NULLS LAST, file_name) - 1)::INT AS file_rank FROM dated)
SELECT *,
       CASE WHEN file_rank < 4 THEN 'train' WHEN file_rank = 4 THEN 'val' WHEN file_rank = 5 THEN 'test'
            ELSE 'unused' END AS split,
       (SELECT count(*) FROM net_sessions s WHERE s.file_id = ranked.file_id) AS n_rows
FROM ranked
