WITH raw AS (FROM @read_capture_folder)
SELECT *, dense_rank() OVER (ORDER BY label) - 1 AS label_id, time_bucket(INTERVAL 20 SECONDS, ts) AS window_start
FROM @tidied_flows WHERE lower(label) NOT IN ('', 'nan', 'none')
