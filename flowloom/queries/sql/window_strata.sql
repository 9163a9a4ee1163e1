WITH counts AS (
  SELECT window_start, label_id, count(*) AS n,
         (SELECT label_id FROM @clean_capture_flows GROUP BY label_id ORDER BY count(*) DESC,
           label_id LIMIT 1) AS normal_id
  FROM @clean_capture_flows GROUP BY window_start, label_id)
SELECT window_start, sum(n)::BIGINT AS n_flows, coalesce(sum(n) FILTER (label_id != normal_id), 0)::BIGINT AS n_attacks,
       normal_id, coalesce(first(label_id ORDER BY n DESC, label_id) FILTER (label_id != normal_id),
         normal_id) AS stratum
FROM counts GROUP BY window_start, normal_id
