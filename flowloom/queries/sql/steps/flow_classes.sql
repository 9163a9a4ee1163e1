WITH raw AS (FROM net_flows)
SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_id
FROM (SELECT DISTINCT coalesce(label, 'nan') AS label FROM @tidied_flows WHERE time_text IS NOT NULL)
WHERE label != ''
