WITH flows AS (
  SELECT f.*, s.subnet_id AS src_subnet_id, d.subnet_id AS dst_subnet_id,
         count(*) OVER (PARTITION BY f.split, s.subnet_id, d.subnet_id, label) AS label_flows
  FROM @split_flows f
  JOIN @snapshot_nodes s ON s.window_start = f.window_start AND s.ip = src_ip
  JOIN @snapshot_nodes d ON d.window_start = f.window_start AND d.ip = dst_ip)
SELECT split, src_subnet_id, dst_subnet_id, count(*) AS n_flows, count(DISTINCT (src_ip, dst_ip)) AS n_host_pairs,
       count(DISTINCT window_start) AS n_windows, first(label ORDER BY label_flows DESC, label) AS top_label
FROM flows GROUP BY split, src_subnet_id, dst_subnet_id
