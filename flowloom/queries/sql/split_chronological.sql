WITH windows AS (
  SELECT window_start, row_number() OVER (ORDER BY window_start) - 1 AS window_rank, count(*) OVER () AS n,
         count(*) AS n_flows
  FROM @clean_flows GROUP BY window_start)
SELECT window_start, window_rank, split, row_number()
       OVER (PARTITION BY split ORDER BY window_start) - 1 AS snapshot_idx,
       n_flows
FROM (SELECT *, @time_split AS split FROM windows)
