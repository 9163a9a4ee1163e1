WITH ranked AS (
  SELECT block_id, window_start, row_number() OVER (PARTITION BY block_id ORDER BY window_start) - 1 AS window_rank,
         count(*) OVER (PARTITION BY block_id) AS n
  FROM @block_windows),
given AS (
  SELECT 'coverage' AS method, window_start, split FROM @split_by_coverage
  UNION ALL SELECT 'chronological', window_start, @time_split FROM ranked),
cells AS (
  SELECT *, unnest(['train', 'val', 'test']) AS split
  FROM (SELECT DISTINCT method, block_id, label FROM given JOIN @block_counts USING (window_start)))
SELECT method, block_id, split, label, coalesce(sum(n_flows), 0)::BIGINT AS n_flows, count(window_start) AS n_windows,
       coalesce(sum(n_flows), 0) >= CASE WHEN split = 'train' THEN 1 ELSE 20 END AS meets_quota
FROM cells LEFT JOIN (FROM given JOIN @block_counts USING (window_start)) USING (method, block_id, split, label)
GROUP BY method, block_id, split, label
