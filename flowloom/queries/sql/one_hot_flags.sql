SELECT row_id, split,
       coalesce(list(x::INT ORDER BY position) FILTER (starts_with(feature, 'src_flags_')), []) AS src_hot,
       coalesce(list(x::INT ORDER BY position) FILTER (starts_with(feature, 'dst_flags_')), []) AS dst_hot
FROM @clean_sessions LEFT JOIN (FROM @encoded_session_values WHERE feature[4:10] = '_flags_') USING (row_id)
GROUP BY row_id, split
