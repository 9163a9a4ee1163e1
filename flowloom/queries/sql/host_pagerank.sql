WITH RECURSIVE flows AS (FROM @split_flows WHERE split = 'train'),
hosts AS (SELECT ip, count(*) FILTER (sent) AS n_sent, count(*) OVER () AS n FROM @ends GROUP BY ip),
ranks AS (
  SELECT 0 AS step, ip, n_sent, n, 1 / n AS pagerank FROM hosts
  UNION ALL
  SELECT step + 1, ip, n_sent, n,
         0.15 / n + 0.85 * (coalesce(received, 0) + sum(CASE WHEN n_sent = 0 THEN pagerank ELSE 0 END) OVER () / n)
  FROM ranks
  LEFT JOIN (SELECT dst_ip, sum(pagerank / n_sent) AS received FROM flows JOIN ranks ON ip = src_ip GROUP BY dst_ip)
    ON dst_ip = ip
  WHERE step < 20)
SELECT ip, pagerank FROM ranks WHERE step = 20
