SELECT row_id, split, row_number() OVER (PARTITION BY split ORDER BY ts, row_id) - 1 AS position, ts, label_id, features
FROM @featured_flows
