-- One move per step. "given" lists the split of each priority: 0 none yet, 1 train, 2 val, 3 test.
-- Phases 2 and 3 seed that split; phase 4 places the remaining windows.
WITH RECURSIVE cells AS (
  SELECT block_id, priority, label_id, n_flows, rarity
  FROM @block_counts JOIN @rank_windows_by_rarity USING (block_id, window_start)),
play AS (
  SELECT block_id, [cap_train, cap_val, cap_test] AS capacity, 2 AS phase, [0 FOR i IN range(n_windows)] AS given
  FROM @select_block
  UNION ALL (
    WITH options AS (
      SELECT *, unnest(CASE WHEN phase = 4 THEN [1, 2, 3] ELSE [phase] END) AS target FROM play
      WHERE list_contains(given, 0)),
    needs AS (
      SELECT *, len([s FOR s IN given IF s = target]) AS size,
             sum(CASE WHEN given[priority] = target THEN n_flows ELSE 0 END)
               OVER (PARTITION BY block_id, target, label_id)
               < CASE WHEN target = 1 THEN 1 ELSE 20 END AS needed
      FROM options JOIN cells USING (block_id)),
    moves AS (
      SELECT block_id, capacity, phase, given, target, priority, size < capacity[target] AS has_room,
             round(sum(needed::INT * rarity) - 0.05::DOUBLE * size / capacity[target], 12) AS gain
      FROM needs WHERE given[priority] = 0 AND (phase < 4 OR priority = list_position(given, 0))
      GROUP BY block_id, capacity, phase, given, target, priority, size),
    best AS (
      SELECT *, has_room AND (phase = 4 OR gain > 0) AS made FROM moves
      QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY has_room DESC, gain DESC, priority, target) = 1)
    SELECT block_id, capacity, phase + (NOT made)::INT,
           [CASE WHEN made AND i = priority THEN target ELSE s END FOR s, i IN given]
    FROM best))
SELECT window_start, block_id, selected, ['train', 'val', 'test'][given[priority]] AS split
FROM play JOIN @rank_windows_by_rarity USING (block_id) JOIN @select_block USING (block_id)
WHERE NOT list_contains(given, 0)
