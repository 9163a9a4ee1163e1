WITH flows AS (FROM @clean_tunnel_flows)
SELECT window_start, ip, @node_id AS node_id, count(*) FILTER (NOT sent) AS in_degree,
       count(*) FILTER (sent) AS out_degree,
       count(DISTINCT peer) FILTER (peer != ip) AS n_peers
FROM @ends GROUP BY window_start, ip HAVING count(*) > 50
