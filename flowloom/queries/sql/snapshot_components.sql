WITH RECURSIVE flows AS (FROM @clean_flows),
links AS (SELECT DISTINCT window_start, ip, peer FROM @ends),
reached AS (
  SELECT window_start, ip, ip AS origin FROM links
  UNION SELECT window_start, peer, origin FROM reached JOIN links USING (window_start, ip) WHERE origin < peer)
SELECT *, count(*) OVER (PARTITION BY window_start, component_ip) AS component_size
FROM (SELECT window_start, ip, min(origin) AS component_ip FROM reached GROUP BY ALL)
