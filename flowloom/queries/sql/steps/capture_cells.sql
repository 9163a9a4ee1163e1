-- The values that are present.
SELECT file_name, record_no, column_name, fields[place] AS text,
       regexp_replace(text, @outer_space, '', 'g') AS bare,
       regexp_full_match(bare, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') AS is_number
FROM @capture_records JOIN @capture_headers USING (file_id)
WHERE text NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'null', 'NULL')
