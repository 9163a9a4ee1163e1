WITH flows AS (FROM @featured_feed), nodes AS (SELECT *, 'train' AS split FROM @upsert_feed_snapshots)
SELECT row_id AS record_id, * EXCLUDE (row_id, split, snapshot_idx) FROM @linked_edges
