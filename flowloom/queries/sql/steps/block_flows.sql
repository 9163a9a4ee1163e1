SELECT * FROM @clean_tunnel_flows JOIN @split_by_coverage USING (window_start) WHERE selected
