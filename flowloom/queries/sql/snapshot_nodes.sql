WITH flows AS (FROM @featured_flows), subnets AS (FROM @subnet_vocabulary)
SELECT window_start, ip, split, node_idx, node_id, subnet_id, in_degree, out_degree, priv_ratio, pkt_sum
FROM @numbered_hosts
