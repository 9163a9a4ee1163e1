SELECT line_id, file_id, file_name, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS record_no,
       @csv_fields AS fields
FROM (SELECT *, @latin1 AS line FROM (SELECT line_id, file_id, line_bytes AS bytes FROM capture_lines))
JOIN capture_files USING (file_id) JOIN @admit_capture_files USING (file_name)
WHERE status = 'admitted' AND line != ''
