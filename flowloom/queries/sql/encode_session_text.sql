SELECT row_id, split,
       (max(x) FILTER (feature = 'protocol_name'))::BIGINT AS protocol_code,
       (max(x) FILTER (feature = 'direction'))::BIGINT AS direction_code,
       (max(x) FILTER (feature = 'src_payload_text'))::BIGINT AS src_payload_code,
       (max(x) FILTER (feature = 'dst_payload_text'))::BIGINT AS dst_payload_code,
       (max(x) FILTER (feature = 'src_payload_length'))::BIGINT AS src_payload_length,
       (max(x) FILTER (feature = 'dst_payload_length'))::BIGINT AS dst_payload_length
FROM @clean_sessions JOIN @encoded_session_values USING (row_id) GROUP BY row_id, split
