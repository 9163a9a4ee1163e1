SELECT 'chronological' AS dataset, split, window_start, label_id, label FROM @split_flows
UNION ALL SELECT 'coverage', split, window_start, label_id, label FROM @block_flows
UNION ALL SELECT 'file_split_initial', initial_split, window_start, label_id, NULL FROM @resplit_sessions
UNION ALL SELECT 'file_split', split, window_start, label_id, NULL FROM @resplit_sessions
