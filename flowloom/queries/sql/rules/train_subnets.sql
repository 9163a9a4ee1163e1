-- The subnets of the train rows of "flows" in order of first appearance.
SELECT subnet_key, row_number() OVER (ORDER BY min(place)) AS subnet_id, count(DISTINCT ip) AS n_hosts
FROM (
  SELECT ip, @subnet_key AS subnet_key, row_number() OVER (ORDER BY sent DESC, ts, row_id) AS place
  FROM @ends WHERE split = 'train')
GROUP BY subnet_key
