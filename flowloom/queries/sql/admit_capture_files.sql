SELECT file_name,
       CASE WHEN file_name NOT LIKE '%.csv' OR file_name LIKE '.%' THEN 'not_csv'
            WHEN list_contains(names, 'Timestamp') THEN 'admitted' ELSE 'no_timestamp' END AS status,
       CASE WHEN status != 'not_csv' THEN names END AS column_names,
       (SELECT count(*) FROM capture_lines l WHERE l.file_id = f.file_id AND octet_length(line_bytes) > 0) AS n_records
FROM capture_files f
JOIN (SELECT file_id, list(column_name ORDER BY place) AS names FROM @capture_headers GROUP BY file_id) USING (file_id)
