-- The unquoted fields of "line".
[CASE WHEN regexp_full_match(field, '(?s)".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
 FOR field IN regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*"?)*)', 1)]
