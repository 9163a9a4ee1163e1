SELECT * FROM @clean_flows JOIN (SELECT * EXCLUDE (n_flows) FROM @split_chronological) USING (window_start)
