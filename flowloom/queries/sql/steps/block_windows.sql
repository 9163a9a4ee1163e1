SELECT window_start, row_number() OVER (ORDER BY window_start) - 1 AS window_rank,
       least(9, (row_number() OVER (ORDER BY window_start) - 1) // 30)::INT AS block_id
FROM @clean_tunnel_flows GROUP BY window_start
