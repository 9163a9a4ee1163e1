WITH cells AS (
  SELECT dataset, split, label_id, label FROM @dataset_rows WHERE label IS NOT NULL
  UNION
  SELECT *, unnest([0, 1]), unnest(['Normal', 'Attack'])
  FROM (SELECT *, unnest(['train', 'val', 'test']) FROM (VALUES ('file_split_initial'), ('file_split'))))
SELECT dataset, split, cells.label_id, cells.label, count(*) FILTER (r.label_id = cells.label_id) AS n_edges,
       count(DISTINCT window_start) AS n_snapshots
FROM cells LEFT JOIN @dataset_rows r USING (dataset, split) GROUP BY ALL
