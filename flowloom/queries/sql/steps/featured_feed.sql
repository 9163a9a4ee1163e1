WITH flows AS (SELECT * FROM @feed_flows LEFT JOIN @flow_classes USING (label)), scaled AS (FROM @scaled_feed_values)
FROM @flows_with_features
