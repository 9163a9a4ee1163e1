SELECT label, min(window_start) AS first_window, max(window_start) AS last_window,
       count(DISTINCT window_start) AS n_windows,
       count(*) AS n_flows, count(DISTINCT src_ip) AS n_sources, count(DISTINCT dst_ip) AS n_targets,
       count(DISTINCT split) > 1 AS crosses_split
FROM (SELECT *, window_rank - dense_rank() OVER (PARTITION BY label ORDER BY window_rank) AS run FROM @attack_flows)
GROUP BY label, run
