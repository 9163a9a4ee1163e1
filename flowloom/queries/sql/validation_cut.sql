WITH snapshots AS (
  SELECT row_number() OVER (ORDER BY split, window_start) - 1 AS position, split, window_start,
         sum(label_id)::BIGINT AS n_attacks, count(*) OVER () AS n
  FROM @clean_sessions WHERE split != 'test' GROUP BY split, window_start),
summed AS (
  SELECT *, sum(n_attacks) OVER (ORDER BY position DESC)::BIGINT AS suffix_attacks, greatest(1, n * 9 // 10) AS start,
         n >= 2 AND sum(CASE WHEN split = 'val' THEN n_attacks ELSE 0 END) OVER () < 50 AS moves
  FROM snapshots),
marked AS (
  SELECT *, moves AND position BETWEEN 2 AND start AND (start - position) % greatest(1, n // 20) = 0 AS is_candidate
  FROM summed)
SELECT position, split, window_start, n_attacks, suffix_attacks, is_candidate,
       moves AND position = coalesce(
         (SELECT max(position) FROM marked WHERE is_candidate AND suffix_attacks >= 50),
         (SELECT position FROM marked WHERE is_candidate ORDER BY suffix_attacks DESC, position DESC LIMIT 1),
         start) AS is_cut
FROM marked
