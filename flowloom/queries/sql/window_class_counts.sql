WITH cells AS (
  SELECT window_start, block_id, unnest((SELECT list(DISTINCT label_id) FROM @block_counts)) AS label_id
  FROM @block_windows)
SELECT window_start, label_id, block_id, coalesce(c.n_flows, 0) AS n_flows,
       sum(coalesce(c.n_flows, 0)) OVER (PARTITION BY block_id, label_id ORDER BY window_start)::BIGINT AS running_flows
FROM cells LEFT JOIN @block_counts c USING (window_start, block_id, label_id)
