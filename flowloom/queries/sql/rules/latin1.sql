-- The text of the Latin-1 "bytes".
coalesce(array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(bytes), '..')], ''), '')
