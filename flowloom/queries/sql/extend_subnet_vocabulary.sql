WITH flows AS (FROM @feed_flows)
SELECT subnet_key, subnet_id, false AS is_new FROM @subnet_vocabulary
UNION ALL
SELECT subnet_key, (SELECT count(*) FROM @subnet_vocabulary) + row_number() OVER (ORDER BY subnet_id), true
FROM @train_subnets ANTI JOIN @subnet_vocabulary USING (subnet_key)
