SELECT window_start, label, count(*) AS n_flows FROM @feed_flows GROUP BY ALL
