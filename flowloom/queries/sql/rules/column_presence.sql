-- How well the sessions of "train" fill each raw column.
SELECT column_name, count(*) FILTER (present) AS n_present, avg(present::INT) AS present_share,
       10 * count(*) FILTER (present) > 3 * count(*) AS kept
FROM @session_cells SEMI JOIN train USING (row_id) GROUP BY column_name
