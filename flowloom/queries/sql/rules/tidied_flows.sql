-- All rows of "raw" with stripped label, filled endpoints and the time "ts".
SELECT * EXCLUDE (written) REPLACE (
         regexp_replace(label, @outer_space, '', 'g') AS label,
         coalesce(regexp_replace(src_ip, @outer_space, '', 'g'), 'nan') AS src_ip,
         coalesce(regexp_replace(dst_ip, @outer_space, '', 'g'), 'nan') AS dst_ip,
         coalesce(src_port, 0) AS src_port),
       src_ip IS NOT NULL AND dst_ip IS NOT NULL AS has_addresses,
       @day_first_time AS ts
FROM (SELECT *, regexp_replace(time_text, @outer_space, '', 'g') AS written FROM raw)
