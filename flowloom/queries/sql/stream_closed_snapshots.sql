WITH flows AS (
  SELECT *, window_start + INTERVAL 620 SECONDS AS deadline FROM @feed_flows
  WHERE exported_at <= deadline AND deadline < (SELECT max(exported_at) FROM flow_feed))
SELECT window_start, sum(n_sent)::BIGINT AS n_edges, count(*) AS n_nodes, max(degree) AS max_degree
FROM (SELECT window_start, ip, count(*) AS degree, count(*) FILTER (sent) AS n_sent FROM @ends GROUP BY ALL)
GROUP BY window_start
