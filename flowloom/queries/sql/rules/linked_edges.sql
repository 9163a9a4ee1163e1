-- "flows" as edges between "nodes".
WITH featured AS (SELECT *, [ln(1 + in_degree), ln(1 + out_degree), priv_ratio, pkt_sum]::FLOAT[] AS x FROM nodes)
SELECT f.row_id, f.split, f.window_start,
       dense_rank() OVER (PARTITION BY f.split ORDER BY f.window_start) - 1 AS snapshot_idx,
       row_number() OVER (PARTITION BY f.split, f.window_start ORDER BY f.ts, f.row_id) - 1 AS edge_idx,
       s.node_idx AS src_idx, d.node_idx AS dst_idx, s.node_id AS src_id, d.node_id AS dst_id,
       s.subnet_id AS src_subnet_id, d.subnet_id AS dst_subnet_id, s.x AS src_x, d.x AS dst_x,
       f.label_id, f.features::FLOAT[] AS edge_attr
FROM flows f
JOIN featured s ON s.split = f.split AND s.window_start = f.window_start AND s.ip = f.src_ip
JOIN featured d ON d.split = f.split AND d.window_start = f.window_start AND d.ip = f.dst_ip
