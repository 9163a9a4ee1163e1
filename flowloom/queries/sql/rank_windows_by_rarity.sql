SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY round(score, 12) DESC, window_start) AS priority
FROM (SELECT window_start, block_id, sum(n_flows * rarity) AS score FROM @block_counts GROUP BY ALL)
