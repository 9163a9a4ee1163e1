WITH blocks AS (
  SELECT block_id, min(window_start) AS first_window, max(window_start) AS last_window,
         count(DISTINCT window_start) AS n_windows, sum(n_flows)::BIGINT AS n_flows,
           count(DISTINCT label_id) AS n_classes,
         n_classes = (SELECT count(DISTINCT label_id) FROM @labelled_tunnel_rows) AS complete,
         greatest(1, least(n_windows - 2, n_windows * 8 // 10)) AS t,
         greatest(t + 1, least(n_windows - 1, n_windows * 9 // 10)) AS v
  FROM @block_counts GROUP BY block_id)
SELECT * EXCLUDE (t, v),
       block_id = coalesce(max(block_id) FILTER (complete) OVER (), least(8, max(block_id) OVER ())) AS selected,
       t AS cap_train, v - t AS cap_val, greatest(1, n_windows - v) AS cap_test
FROM blocks
