-- The feed has no splits; all its flows stand in one.
WITH raw AS (SELECT DISTINCT ON (record_id) record_id AS row_id, * FROM flow_feed)
SELECT * REPLACE (coalesce(label, 'nan') AS label), time_bucket(INTERVAL 20 SECONDS, ts) AS window_start,
       'train' AS split
FROM @tidied_flows WHERE label IS DISTINCT FROM '' AND ts IS NOT NULL
