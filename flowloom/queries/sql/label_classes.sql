WITH classes AS (
  SELECT 'net_flows' AS source_table, label_id, label FROM @flow_classes
  UNION SELECT 'tunnel_flows', label_id, label FROM @labelled_tunnel_rows
  UNION SELECT 'capture_lines', label_id, label FROM @labelled_capture_rows),
flows AS (
  SELECT 'net_flows' AS source_table, label_id, window_start FROM @clean_flows
  UNION ALL SELECT 'tunnel_flows', label_id, window_start FROM @clean_tunnel_flows
  UNION ALL SELECT 'capture_lines', label_id, window_start FROM @clean_capture_flows)
SELECT source_table, label_id, label, count(window_start) AS n_flows, count(DISTINCT window_start) AS n_windows
FROM classes LEFT JOIN flows USING (source_table, label_id) GROUP BY ALL
