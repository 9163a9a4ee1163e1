WITH RECURSIVE windows AS (SELECT window_rank, list(label_id) AS classes FROM @block_counts GROUP BY window_rank),
walk AS (
  SELECT -1::BIGINT AS window_rank, -1 AS block_id, 0 AS size, []::BIGINT[] AS held, true AS closes
  UNION ALL
  SELECT *, block_id < 9 AND size >= 30 AND len(held) = (SELECT count(DISTINCT label_id) FROM @block_counts)
  FROM (
    SELECT w.window_rank, block_id + closes::INT AS block_id, CASE WHEN closes THEN 1 ELSE size + 1 END AS size,
           CASE WHEN closes THEN classes ELSE list_distinct(held || classes) END AS held
    FROM walk JOIN windows w ON w.window_rank = walk.window_rank + 1))
SELECT window_start, window_rank, walk.block_id, bool_or(closes) OVER (PARTITION BY walk.block_id) AS closed
FROM walk JOIN @block_windows USING (window_rank)
