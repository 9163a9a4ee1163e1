-- The split of the window with "window_rank" among "n" windows.
CASE WHEN window_rank < n * 8 // 10 THEN 'train' WHEN window_rank < n * 9 // 10 THEN 'val' ELSE 'test' END
