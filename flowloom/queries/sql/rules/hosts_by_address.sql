-- The hosts of "flows", numbered by address.
SELECT split, window_start, ip, row_number() OVER (PARTITION BY split, window_start ORDER BY ip) - 1 AS node_idx,
       node_id, in_degree, out_degree, priv_ratio, pkt_sum
FROM @hosts
