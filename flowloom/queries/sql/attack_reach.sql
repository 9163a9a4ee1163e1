WITH RECURSIVE chains AS (
  SELECT dst_ip AS ip, window_start AS reached, 1 AS hops FROM @attack_flows
  UNION
  SELECT dst_ip, window_start, hops + 1 FROM chains JOIN @clean_flows ON src_ip = ip AND window_start > reached
  WHERE hops < 4)
SELECT ip, min(hops) AS min_hops, min(reached) AS first_reached FROM chains GROUP BY ip
