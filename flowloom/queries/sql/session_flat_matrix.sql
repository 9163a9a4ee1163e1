SELECT row_id, split, row_number() OVER (PARTITION BY split ORDER BY file_rank, row_id) - 1 AS position, label_id,
       scaled AS features
FROM @final_sessions
