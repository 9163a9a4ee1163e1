WITH cells AS (SELECT *, unnest(['train', 'val', 'test']) AS split
  FROM (SELECT DISTINCT label_id, label FROM @labelled_capture_rows)),
flows AS (
  SELECT label_id, window_start, split AS drawn,
         split != 'train' AND window_start < (SELECT max(window_start) FROM @split_stratified
           WHERE split = 'train') AS early
  FROM @clean_capture_flows JOIN @split_stratified USING (window_start))
SELECT split, label_id, label, count(drawn) AS class_flows, count(*) FILTER (drawn = split) AS n_flows,
       count(DISTINCT window_start) FILTER (drawn = split) AS n_windows,
       count(*) FILTER (drawn = split AND early) AS n_early_flows
FROM cells LEFT JOIN flows USING (label_id) GROUP BY split, label_id, label
