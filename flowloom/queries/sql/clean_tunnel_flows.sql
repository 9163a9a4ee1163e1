SELECT row_id, ts, date_trunc('minute', ts) AS window_start, src_ip, dst_ip, src_port, label, label_id
FROM @labelled_tunnel_rows WHERE ts IS NOT NULL
