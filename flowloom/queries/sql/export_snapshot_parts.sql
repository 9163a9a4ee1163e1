WITH edges AS (SELECT *, edge_idx // 64 AS part FROM @chronological_dataset),
touched AS (SELECT DISTINCT window_start, part, unnest([src_idx, dst_idx]) AS node_idx FROM edges),
nodes AS (
  SELECT window_start, part, list(node_idx ORDER BY node_idx) AS node_idx, list(node_id ORDER BY node_idx) AS n_id,
         list(subnet_id ORDER BY node_idx) AS subnet_id,
         list([ln(1 + in_degree), ln(1 + out_degree), priv_ratio, pkt_sum]::FLOAT[] ORDER BY node_idx) AS x
  FROM touched JOIN @snapshot_nodes USING (window_start, node_idx) GROUP BY window_start, part),
parts AS (
  SELECT split, window_start, part, snapshot_idx, count(*) OVER (PARTITION BY window_start) AS n_parts,
         [list(list_position(node_idx, src_idx) - 1 ORDER BY edge_idx),
          list(list_position(node_idx, dst_idx) - 1 ORDER BY edge_idx)]::BIGINT[][] AS edge_index,
         list(edge_attr ORDER BY edge_idx) AS edge_attr, list(label_id ORDER BY edge_idx) AS edge_labels
  FROM edges JOIN nodes USING (window_start, part) GROUP BY split, window_start, part, snapshot_idx)
SELECT split, window_start, part, snapshot_idx, n_parts,
       node_idx, n_id, subnet_id, x, edge_index, edge_attr, edge_labels
FROM parts JOIN nodes USING (window_start, part)
