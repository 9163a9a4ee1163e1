-- The hosts of "flows", numbered by id, with their ids in "subnets".
SELECT hosts.*, coalesce(subnet_id, 0) AS subnet_id,
       row_number() OVER (PARTITION BY split, window_start ORDER BY node_id, ip) - 1 AS node_idx
FROM @hosts AS hosts LEFT JOIN subnets ON subnets.subnet_key = @subnet_key
