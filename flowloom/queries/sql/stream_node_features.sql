WITH flows AS (SELECT *, CASE WHEN isfinite(total_fwd_packets) THEN total_fwd_packets ELSE 0 END AS packets
  FROM @feed_flows)
SELECT window_start, ip, node_id, in_degree, out_degree, priv_ratio, pkt_sum AS packets,
       in_degree + out_degree > 50 AS is_hub
FROM @hosts
