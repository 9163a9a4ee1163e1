-- Sessions as flows: their features hold the raw packet totals too, and pruned columns count as 0.
WITH kept AS (SELECT column_name FROM @prune_sparse_columns WHERE kept),
all_values AS (FROM @encoded_session_values),
scaler AS (FROM @fit_session_scaler),
vectors AS (
  SELECT row_id, list(x ORDER BY position) AS scaled,
         (SELECT count(*) FROM kept WHERE column_name IN ('src_bytes', 'dst_bytes')) AS n_leading
  FROM @scaled_values GROUP BY row_id)
SELECT t.* REPLACE (CASE WHEN 'src_port' IN (FROM kept) THEN t.src_port ELSE 0 END AS src_port),
       CASE WHEN 'src_packets' IN (FROM kept) THEN coalesce(src_packets, 0) ELSE 0 END AS packets,
       scaled,
       scaled[:n_leading]
         || CASE WHEN 'dst_packets' IN (FROM kept) THEN [coalesce(dst_packets, 0)] ELSE [] END
         || CASE WHEN 'src_packets' IN (FROM kept) THEN [coalesce(src_packets, 0)] ELSE [] END
         || scaled[n_leading + 1:] AS features
FROM @timed_sessions t JOIN vectors USING (row_id) JOIN net_sessions USING (row_id)
