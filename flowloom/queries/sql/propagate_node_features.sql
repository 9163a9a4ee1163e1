WITH flows AS (FROM @clean_flows),
members AS (SELECT window_start, ip, peer FROM @ends UNION SELECT window_start, ip, ip FROM @snapshot_nodes),
once AS (
  SELECT m.window_start, m.ip, avg(ln(1 + in_degree)) AS log_in, avg(ln(1 + out_degree)) AS log_out,
         avg(priv_ratio) AS priv_ratio, avg(pkt_sum) AS pkt_sum
  FROM members m JOIN @snapshot_nodes n ON n.window_start = m.window_start AND n.ip = m.peer GROUP BY 1, 2)
SELECT m.window_start, m.ip, avg(log_in) AS log_in, avg(log_out) AS log_out, avg(priv_ratio) AS priv_ratio,
       avg(pkt_sum) AS pkt_sum
FROM members m JOIN once n ON n.window_start = m.window_start AND n.ip = m.peer GROUP BY 1, 2
