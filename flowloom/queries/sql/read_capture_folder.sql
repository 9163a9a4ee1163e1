WITH slots AS (
  SELECT file_name, record_no, unnest((SELECT list(column_name) FROM @infer_capture_schema)) AS column_name
  FROM @capture_records)
SELECT file_name, record_no,
       max(text) FILTER (column_name = 'Src IP') AS src_ip,
       max(text) FILTER (column_name = 'Dst IP') AS dst_ip,
       coalesce(max(TRY_CAST(bare AS DOUBLE)) FILTER (column_name = 'Src Port' AND is_number), 0) AS src_port,
       max(text) FILTER (column_name = 'Timestamp') AS time_text,
       max(text) FILTER (column_name = 'Label') AS label,
       coalesce(max(TRY_CAST(bare AS DOUBLE)) FILTER (is_packet_column AND is_number), 0) AS packets,
       list(TRY_CAST(bare AS DOUBLE) ORDER BY feature_position) FILTER (feature_position IS NOT NULL) AS features
FROM slots JOIN @infer_capture_schema USING (column_name)
LEFT JOIN @capture_cells USING (file_name, record_no, column_name)
GROUP BY file_name, record_no
