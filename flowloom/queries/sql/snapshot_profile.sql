WITH flows AS (FROM @split_flows),
edges AS (
  SELECT window_start, split, count(*) AS n_edges, count(DISTINCT (src_ip, dst_ip)) AS n_pairs,
         count(*) FILTER (src_ip = dst_ip) AS n_self_loops, count(DISTINCT label) AS n_classes
  FROM flows GROUP BY ALL),
nodes AS (
  SELECT window_start, count(*) AS n_nodes, max(degree) AS max_degree, first(ip ORDER BY degree DESC, ip) AS top_ip,
         count(*) FILTER (degree > 50) AS n_hubs
  FROM (SELECT window_start, ip, count(*) AS degree FROM @ends GROUP BY ALL) GROUP BY window_start)
SELECT window_start, split, n_nodes, n_edges, n_pairs, n_self_loops, n_classes, max_degree, top_ip, n_hubs
FROM edges JOIN nodes USING (window_start)
