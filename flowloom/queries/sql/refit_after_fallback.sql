WITH train AS (FROM @resplit_sessions WHERE split = 'train'),
train_values AS (FROM @session_values SEMI JOIN train USING (row_id))
FROM @fitted_scaler
