SELECT row_id, window_start, label_id, split AS initial_split,
       CASE WHEN split = 'test' OR boundary IS NULL THEN split WHEN window_start < boundary THEN 'train' ELSE 'val' END
         AS split
FROM (SELECT *, (SELECT window_start FROM @validation_cut WHERE is_cut) AS boundary FROM @clean_sessions)
