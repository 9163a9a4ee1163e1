WITH sizes AS (
  SELECT stratum, count(*) AS size, sum(count(*)) OVER () AS n, (sum(count(*)) OVER () + 4) // 5 AS m
  FROM @window_strata GROUP BY stratum),
trained AS (
  SELECT *, (n - m) * size // n + (row_number() OVER (ORDER BY (n - m) * size % n DESC, stratum)
                                   <= n - m - sum((n - m) * size // n) OVER ())::INT AS n_train
  FROM sizes),
quotas AS (
  SELECT *, (m // 2) * (size - n_train) // m
            + (row_number() OVER (ORDER BY (m // 2) * (size - n_train) % m DESC, stratum)
               <= m // 2 - sum((m // 2) * (size - n_train) // m) OVER ())::INT AS n_val
  FROM trained),
drawn AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('42:' || epoch(window_start)::BIGINT)) AS place
  FROM @window_strata)
SELECT window_start, stratum,
       CASE WHEN place <= n_train THEN 'train' WHEN place <= n_train + n_val THEN 'val' ELSE 'test' END AS split,
       n_train::BIGINT AS n_train, n_val::BIGINT AS n_val, (size - n_train - n_val)::BIGINT AS n_test
FROM drawn JOIN quotas USING (stratum)
