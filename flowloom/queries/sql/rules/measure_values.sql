-- One row for each measure of each row of "flows".
SELECT row_id,
       list_position(['protocol', 'flow_duration', 'total_fwd_packets', 'total_bwd_packets', 'fwd_bytes', 'bwd_bytes',
                      'fwd_len_max', 'fwd_len_mean', 'bwd_len_max', 'bwd_len_mean', 'bytes_per_s', 'packets_per_s',
                      'gap_mean', 'fwd_header_len', 'syn_count', 'rst_count', 'urg_count', 'down_up_ratio', 'ack_pct',
                      'init_window', 'clock_skew', 'rtt_ms', 'idle_mean', 'sample_rate'], feature) - 1 AS position,
       feature, TRY_CAST(text AS DOUBLE) AS x
FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM flows)
UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE row_id)))
WHERE position IS NOT NULL
