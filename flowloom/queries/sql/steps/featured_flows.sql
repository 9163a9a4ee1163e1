WITH flows AS (FROM @split_flows), scaled AS (FROM @scaled_flow_values)
FROM @flows_with_features
