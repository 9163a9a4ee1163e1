WITH flows AS (FROM tunnel_flows),
raw_values AS (SELECT * FROM @measure_values JOIN (SELECT row_id, split FROM @block_flows) USING (row_id)),
bounds AS (
  SELECT position,
         coalesce(min(x) FILTER (isfinite(x)), 0) AS train_low,
         coalesce(max(x) FILTER (isfinite(x)), 0) AS train_high,
         CASE WHEN bool_or(x IS NULL OR isnan(x)) THEN least(train_low, 0) ELSE train_low END AS other_low,
         CASE WHEN bool_or(x IS NULL OR isnan(x)) THEN greatest(train_high, 0) ELSE train_high END AS other_high
  FROM raw_values WHERE split = 'train' GROUP BY position)
SELECT * REPLACE (
  CASE WHEN x = '-inf'::DOUBLE THEN CASE WHEN split = 'train' THEN train_low ELSE other_low END
       WHEN x = 'inf'::DOUBLE THEN CASE WHEN split = 'train' THEN train_high ELSE other_high END
       ELSE x END AS x)
FROM raw_values JOIN bounds USING (position)
