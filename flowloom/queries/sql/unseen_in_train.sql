WITH flows AS (FROM @split_flows),
mentions AS (
  SELECT split, row_id, 'host' AS kind, [ip] AS value FROM @ends
  UNION ALL SELECT split, row_id, 'subnet', [@subnet_key] FROM @ends
  UNION ALL SELECT split, row_id, 'pair', [src_ip, dst_ip] FROM flows
  UNION ALL SELECT split, row_id, 'class', [label] FROM flows)
SELECT split, kind, count(DISTINCT value) AS n_distinct, count(DISTINCT value) FILTER (unseen) AS n_unseen,
       count(DISTINCT row_id) AS n_flows, count(DISTINCT row_id) FILTER (unseen) AS n_flows_unseen
FROM (SELECT *, NOT bool_or(split = 'train') OVER (PARTITION BY kind, value) AS unseen FROM mentions)
WHERE split != 'train' GROUP BY split, kind
