WITH names AS (
  SELECT column_name, (row_number() OVER (ORDER BY min((file_name, place))) - 1)::INT AS position,
         count(DISTINCT file_name) AS n_files
  FROM @capture_headers JOIN capture_files USING (file_id) JOIN @admit_capture_files USING (file_name)
  WHERE status = 'admitted' GROUP BY column_name),
checked AS (
  SELECT column_name, position, n_files, count(text) AS n_present,
         coalesce(bool_and(is_number), true) AS is_numeric,
         list_position(['Total Fwd Packets', 'Total Fwd Packet', 'Tot Fwd Pkts', 'Fwd Packets', 'Total Fwd Pkts'],
                       column_name) AS preference
  FROM names LEFT JOIN @capture_cells USING (column_name) GROUP BY column_name, position, n_files),
marked AS (
  SELECT *, is_numeric AND column_name NOT IN
            ('Label', 'Timestamp', 'Flow ID', 'Src IP', 'Dst IP', 'Src Port', 'Dst Port') AS is_feature
  FROM checked)
SELECT column_name, position, n_files, n_present, is_numeric,
       CASE WHEN is_feature THEN row_number() OVER (PARTITION BY is_feature ORDER BY position) - 1 END::INT
         AS feature_position,
       coalesce(preference = min(preference) OVER (), false) AS is_packet_column
FROM marked
