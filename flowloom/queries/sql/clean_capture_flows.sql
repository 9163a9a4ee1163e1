SELECT file_name, record_no, ts, window_start, src_ip, dst_ip, label, label_id
FROM @labelled_capture_rows WHERE ts IS NOT NULL AND has_addresses
