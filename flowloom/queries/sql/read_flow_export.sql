-- Without a schema, NaN and the usual words for "no value" are missing in every column.
WITH flows AS (FROM net_flows),
texts AS (
  SELECT row_id, src_port::DOUBLE AS src_port,
         CASE WHEN COLUMNS('_ip|time_text|label') NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'null', 'NULL')
              THEN COLUMNS('_ip|time_text|label') END
  FROM flows),
numbers AS (
  SELECT row_id, max(nullif(x, 'NaN')) FILTER (feature = 'total_fwd_packets') AS packets,
         list(nullif(x, 'NaN') ORDER BY position) AS features
  FROM @measure_values GROUP BY row_id)
SELECT row_id, src_ip, dst_ip, src_port, time_text, label, packets, features FROM texts JOIN numbers USING (row_id)
