SELECT date_trunc('hour', ts) AS hour_start, feature, count(*) AS n_flows, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS deviation
FROM @scaled_feed_values JOIN @feed_flows USING (row_id) GROUP BY hour_start, feature
