WITH scaled AS (SELECT split, feature, x FROM @scaled_flow_values JOIN @split_flows USING (row_id)),
train_range AS (SELECT feature, min(x) AS low, max(x) AS high FROM scaled WHERE split = 'train' GROUP BY feature)
SELECT split, feature, count(*) AS n_flows, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS deviation,
       count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM scaled JOIN train_range USING (feature) WHERE split != 'train' GROUP BY split, feature
