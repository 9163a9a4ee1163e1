SELECT row_id, split, window_start, edge_idx, src_idx, dst_idx, src_id, dst_id, label_id, edge_attr
FROM @chronological_dataset
