WITH raw AS (SELECT * REPLACE (coalesce(label, 'nan') AS label) FROM net_flows)
SELECT row_id, ts, time_bucket(INTERVAL 20 SECONDS, ts) AS window_start, src_ip, dst_ip, src_port, label, label_id
FROM @tidied_flows JOIN @flow_classes USING (label) WHERE ts IS NOT NULL
