WITH all_values AS (
  (WITH flows AS (FROM net_flows) SELECT 'net_flows' AS source_table, * FROM @measure_values)
  UNION ALL (WITH flows AS (FROM tunnel_flows) SELECT 'tunnel_flows', * FROM @measure_values))
SELECT source_table, feature, count(*) FILTER (x IS NULL) AS n_null, count(*) FILTER (isnan(x)) AS n_nan,
       count(*) FILTER (isinf(x) AND x > 0) AS n_pos_inf, count(*) FILTER (isinf(x) AND x < 0) AS n_neg_inf,
       count(*) FILTER (isfinite(x)) AS n_finite, count(*) FILTER (isfinite(x) AND x < 0) AS n_negative,
       min(x) FILTER (isfinite(x)) AS finite_min, max(x) FILTER (isfinite(x)) AS finite_max
FROM all_values GROUP BY source_table, feature
