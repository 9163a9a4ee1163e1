WITH flows AS (FROM @featured_flows), nodes AS (FROM @snapshot_nodes)
FROM @linked_edges
