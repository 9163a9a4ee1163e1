FROM @split_flows
WHERE label_id != (SELECT label_id FROM @clean_flows GROUP BY label_id ORDER BY count(*) DESC, label_id LIMIT 1)
