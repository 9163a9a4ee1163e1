WITH flows AS (
  SELECT 1 AS dataset, window_start, src_ip, dst_ip FROM @clean_flows
  UNION ALL SELECT 2, window_start, src_ip, dst_ip FROM @clean_tunnel_flows
  UNION ALL SELECT 3, window_start, src_ip, dst_ip FROM @clean_capture_flows
  UNION ALL SELECT 4, window_start, src_ip, dst_ip FROM @clean_sessions),
hosts AS (
  SELECT ip, @node_id AS node_id, @subnet_key AS subnet_key, count(DISTINCT dataset)::INT AS n_datasets,
         count(*) FILTER (sent) AS n_sent, count(*) FILTER (NOT sent) AS n_received,
         min(window_start) AS first_window, max(window_start) AS last_window
  FROM @ends GROUP BY ip)
SELECT *, count(*) OVER (PARTITION BY node_id) > 1 AS collides FROM hosts
