WITH raw AS (FROM tunnel_flows)
SELECT *, dense_rank() OVER (ORDER BY label) - 1 AS label_id
FROM @tidied_flows WHERE time_text IS NOT NULL AND lower(label) NOT IN ('', 'nan', 'none')
