-- The subnet of the address "ip".
CASE WHEN regexp_full_match(ip, '(?s)\d+\.\d+\.\d+(\..*)?')
     THEN array_to_string([regexp_replace(piece, '^0+(\d)', '\1') FOR piece IN string_split(ip, '.')[1:3]], '.')
     ELSE '0.0.0' END
