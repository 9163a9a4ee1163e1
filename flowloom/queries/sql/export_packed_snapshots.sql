WITH nodes AS (
  SELECT window_start, list(node_id ORDER BY node_idx) AS n_id, list(subnet_id ORDER BY node_idx) AS subnet_id,
         list([ln(1 + in_degree), ln(1 + out_degree), priv_ratio, pkt_sum]::FLOAT[] ORDER BY node_idx) AS x
  FROM @snapshot_nodes GROUP BY window_start),
edges AS (
  SELECT window_start, [list(src_idx ORDER BY edge_idx), list(dst_idx ORDER BY edge_idx)] AS edge_index,
         list(edge_attr ORDER BY edge_idx) AS edge_attr, list(label_id ORDER BY edge_idx) AS edge_labels
  FROM @snapshot_edges GROUP BY window_start)
SELECT split, window_start, snapshot_idx, n_id, subnet_id, x, edge_index, edge_attr, edge_labels
FROM @split_chronological JOIN nodes USING (window_start) JOIN edges USING (window_start)
