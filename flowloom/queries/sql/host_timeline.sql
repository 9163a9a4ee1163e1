SELECT window_start, ip, split, snapshot_idx, node_idx,
       lag(snapshot_idx) OVER timeline AS prev_snapshot_idx,
       lag(node_idx) OVER timeline AS prev_node_idx,
       date_diff('second', lag(window_start) OVER timeline, window_start) AS gap_seconds,
       in_degree + out_degree - lag(in_degree + out_degree) OVER timeline AS degree_change,
       row_number() OVER timeline - 1 AS n_earlier
FROM @snapshot_nodes JOIN @split_chronological USING (window_start, split)
WINDOW timeline AS (PARTITION BY split, ip ORDER BY window_start)
