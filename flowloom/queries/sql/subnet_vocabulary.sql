WITH flows AS (FROM @split_flows)
FROM @train_subnets
