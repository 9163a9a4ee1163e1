-- "flows" with their "scaled" values as a list, and the scaled packet count.
SELECT * FROM flows JOIN (
  SELECT row_id, list(x ORDER BY position) AS features, max(x) FILTER (feature = 'total_fwd_packets') AS packets
  FROM scaled GROUP BY row_id) USING (row_id)
