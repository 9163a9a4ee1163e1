WITH flows AS (FROM @featured_feed), subnets AS (FROM @subnet_vocabulary)
SELECT window_start, ip, node_idx, node_id, subnet_id, in_degree, out_degree, priv_ratio, pkt_sum FROM @numbered_hosts
