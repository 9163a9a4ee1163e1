SELECT window_start, split, snapshot_idx, n_flows AS n_flat_rows, n_edges, n_nodes, n_classes
FROM @split_chronological JOIN @snapshot_profile USING (window_start, split)
