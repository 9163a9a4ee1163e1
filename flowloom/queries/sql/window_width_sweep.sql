WITH flows AS (
  SELECT width_seconds, time_bucket(to_seconds(width_seconds), ts) AS window_start, src_ip, dst_ip, label
  FROM (SELECT *, unnest([10, 20, 60, 300]) AS width_seconds FROM @clean_flows)),
windows AS (
  SELECT width_seconds, count(*) FILTER (sent) AS n_edges, count(DISTINCT ip) AS n_nodes,
         list(DISTINCT label) AS classes,
         row_number() OVER (PARTITION BY width_seconds ORDER BY window_start) - 1 AS window_rank,
         count(*) OVER (PARTITION BY width_seconds) AS n
  FROM @ends GROUP BY width_seconds, window_start)
SELECT width_seconds, @time_split AS split, count(*) AS n_windows, sum(n_edges)::BIGINT AS n_edges,
       sum(n_nodes)::BIGINT AS n_nodes, max(n_nodes) AS max_nodes, max(n_edges) AS max_edges,
       len(list_distinct(flatten(list(classes)))) AS n_classes
FROM windows GROUP BY 1, 2
