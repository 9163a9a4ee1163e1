WITH windows AS (
  SELECT dataset, split, list_position(['train', 'val', 'test'], split) AS step, window_start, count(*) AS n_flows
  FROM @dataset_rows GROUP BY ALL),
checked AS (
  SELECT *,
         EXISTS (FROM windows e WHERE e.dataset = w.dataset AND e.step < w.step
           AND e.window_start >= w.window_start) AS early,
         EXISTS (FROM windows e WHERE e.dataset = w.dataset AND e.step < w.step
           AND e.window_start = w.window_start) AS shared
  FROM windows w)
SELECT dataset, split, count(*) AS n_windows, min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) FILTER (early) AS n_early_windows, coalesce(sum(n_flows) FILTER (early), 0)::BIGINT AS n_early_flows,
       count(*) FILTER (shared) AS n_shared_windows
FROM checked GROUP BY dataset, split
