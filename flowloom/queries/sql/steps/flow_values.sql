WITH flows AS (FROM net_flows)
SELECT * FROM @measure_values JOIN (SELECT row_id, split FROM @split_flows) USING (row_id)
