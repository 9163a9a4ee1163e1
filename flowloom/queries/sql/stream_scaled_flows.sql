SELECT e.record_id, e.window_start, e.label_id, src_id, dst_id, src_subnet_id, dst_subnet_id, features
FROM @apply_saved_state e JOIN @featured_feed USING (record_id)
