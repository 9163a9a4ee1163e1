WITH records AS (
  SELECT *, row_number() OVER (ORDER BY file_name, record_no) AS row_id
  FROM @labelled_capture_rows JOIN @split_stratified USING (window_start) WHERE has_addresses),
all_values AS (
  SELECT row_id, split, generate_subscripts(features, 1) - 1 AS position, '' AS feature, unnest(features) AS x
  FROM records),
train_values AS (FROM all_values WHERE split = 'train'),
scaler AS @fitted_scaler,
flows AS (
  SELECT records.* REPLACE (
           scaled AS features,
           coalesce(scaled[1 + (SELECT feature_position FROM @infer_capture_schema WHERE is_packet_column)],
             packets) AS packets)
  FROM records JOIN (SELECT row_id, list(x ORDER BY position) AS scaled FROM @scaled_values
    GROUP BY row_id) USING (row_id)),
subnets AS @train_subnets,
nodes AS @numbered_hosts
SELECT file_name, record_no, edges.* EXCLUDE (row_id) FROM @linked_edges edges JOIN records USING (row_id)
