-- Sessions are ordered by the rank of their file where flows are ordered by their time.
SELECT f.* REPLACE (r.split AS split), file_rank AS ts FROM @featured_sessions f JOIN @resplit_sessions r USING (row_id)
