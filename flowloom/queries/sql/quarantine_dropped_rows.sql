SELECT 'net_flows' AS source_table, row_id AS input_id,
       CASE WHEN regexp_replace(label, @outer_space, '', 'g') = '' THEN 'label' ELSE 'time' END AS reason
FROM net_flows ANTI JOIN @clean_flows USING (row_id)
UNION ALL
SELECT 'tunnel_flows', row_id,
       CASE WHEN lower(regexp_replace(label, @outer_space, '', 'g')) NOT IN ('', 'nan', 'none') THEN 'time'
            ELSE 'label' END
FROM tunnel_flows ANTI JOIN @clean_tunnel_flows USING (row_id)
UNION ALL
SELECT 'capture_lines', line_id,
       CASE WHEN status IS DISTINCT FROM 'admitted' THEN 'file' WHEN r.record_no IS NULL THEN 'empty'
            WHEN label IS NULL THEN 'label' WHEN ts IS NULL THEN 'time'
            WHEN NOT has_addresses THEN 'address' END AS reason
FROM capture_lines LEFT JOIN capture_files USING (file_id) LEFT JOIN @admit_capture_files USING (file_name)
LEFT JOIN @capture_records r USING (line_id)
LEFT JOIN @labelled_capture_rows l ON l.file_name = r.file_name AND l.record_no = r.record_no
WHERE reason IS NOT NULL
UNION ALL
SELECT 'net_sessions', row_id, CASE WHEN split != 'unused' THEN 'time' ELSE 'file' END
FROM net_sessions LEFT JOIN @split_by_file USING (file_id) WHERE row_id NOT IN (SELECT row_id FROM @clean_sessions)
