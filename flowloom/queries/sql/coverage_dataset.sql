WITH all_values AS (FROM @clamped_values), scaler AS (FROM @fit_clamped_scaler), scaled AS @scaled_values,
featured_block AS (WITH flows AS (FROM @block_flows) FROM @flows_with_features),
flows AS (FROM featured_block),
subnets AS @train_subnets,
nodes AS @numbered_hosts
SELECT e.* REPLACE (list_append(src_x, (s.in_degree + s.out_degree > 50)::FLOAT) AS src_x,
                    list_append(dst_x, (d.in_degree + d.out_degree > 50)::FLOAT) AS dst_x)
FROM @linked_edges e
JOIN nodes s ON s.window_start = e.window_start AND s.node_idx = e.src_idx
JOIN nodes d ON d.window_start = e.window_start AND d.node_idx = e.dst_idx
