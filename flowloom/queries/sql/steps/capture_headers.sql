WITH lines AS (SELECT file_id, @latin1 AS line FROM (SELECT file_id, header_bytes AS bytes FROM capture_files)),
listed AS (
  SELECT file_id, regexp_replace(unnest(names), @outer_space, '', 'g') AS name, generate_subscripts(names, 1) AS place
  FROM (SELECT file_id, @csv_fields AS names FROM lines)),
renamed AS (
  SELECT file_id, place,
         CASE name WHEN 'Source IP' THEN 'Src IP' WHEN 'Destination IP' THEN 'Dst IP'
                   WHEN 'Source Port' THEN 'Src Port' WHEN 'Destination Port' THEN 'Dst Port' ELSE name END AS name
  FROM listed)
SELECT file_id, place,
       concat_ws('.', name, nullif(row_number() OVER (PARTITION BY file_id, name ORDER BY place) - 1, 0)) AS column_name
FROM renamed
