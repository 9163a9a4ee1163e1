-- The sessions of all CSV files that have both times.
WITH timed AS (
  SELECT *,
         [CASE WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
               THEN try_strptime(written, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']) END
          FOR written IN [regexp_replace(text, @outer_space, '', 'g') FOR text IN [start_text, stop_text]]] AS times
  FROM net_sessions)
SELECT row_id, file_rank, split, date_trunc('minute', times[1]) AS window_start,
       (epoch(times[2]) - epoch(times[1])) / 60 AS duration_minutes,
       coalesce(regexp_replace(src_ip, @outer_space, '', 'g'), 'nan') AS src_ip,
       coalesce(regexp_replace(dst_ip, @outer_space, '', 'g'), 'nan') AS dst_ip,
       coalesce(src_port, 0) AS src_port,
       (lower(regexp_replace(label, @outer_space, '', 'g')) IS DISTINCT FROM 'normal')::BIGINT AS label_id
FROM timed JOIN @split_by_file USING (file_id)
WHERE times[1] IS NOT NULL AND times[2] IS NOT NULL
