-- The scaling learned from "train_values".
WITH filled AS (SELECT feature, position, CASE WHEN isfinite(x) THEN x ELSE 0 END AS x FROM train_values),
peaks AS (SELECT *, max(x) OVER (PARTITION BY position) AS train_max FROM filled),
compressed AS (SELECT *, CASE WHEN train_max > 100 THEN ln(1 + abs(x)) ELSE x END AS y FROM peaks)
SELECT feature, position, train_max, train_max > 100 AS logged,
       CASE WHEN min(y) = max(y) THEN min(y) ELSE avg(y) END AS mean,
       CASE WHEN min(y) = max(y) THEN 1 ELSE stddev_pop(y) END AS scale
FROM compressed GROUP BY feature, position, train_max
