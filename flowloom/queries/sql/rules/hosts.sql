-- The hosts of each snapshot of "flows".
SELECT split, window_start, ip, @node_id AS node_id,
       count(*) FILTER (NOT sent) AS in_degree, count(*) FILTER (sent) AS out_degree,
       count(*) FILTER (sent AND src_port < 1024) / (count(*) FILTER (sent) + 1e-6) AS priv_ratio,
       coalesce(sum(packets) FILTER (sent), 0)::DOUBLE AS pkt_sum
FROM @ends GROUP BY split, window_start, ip
