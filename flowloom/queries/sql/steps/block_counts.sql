SELECT block_id, window_start, window_rank, label_id, label, count(*) AS n_flows,
       1 / (1 + sum(count(*)) OVER (PARTITION BY block_id, label_id)) AS rarity
FROM @clean_tunnel_flows JOIN @block_windows USING (window_start)
GROUP BY block_id, window_start, window_rank, label_id, label
