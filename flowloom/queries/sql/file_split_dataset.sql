WITH flows AS (FROM @final_sessions), nodes AS (SELECT *, 0 AS subnet_id FROM @session_snapshot_nodes)
SELECT * EXCLUDE (src_subnet_id, dst_subnet_id) FROM @linked_edges
