SELECT file_name, window_start, label, count(*) AS n_flows, count(DISTINCT src_ip) AS n_sources,
       count(DISTINCT dst_ip) AS n_targets
FROM @clean_capture_flows GROUP BY ALL
