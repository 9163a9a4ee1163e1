WITH flows AS (SELECT *, 0 AS ts FROM @featured_sessions WHERE split = 'unused'),
nodes AS (SELECT *, 0 AS subnet_id FROM @hosts_by_address)
SELECT * EXCLUDE (split, snapshot_idx, src_subnet_id, dst_subnet_id) FROM @linked_edges
