WITH train_values AS (FROM @encoded_session_values JOIN @clean_sessions USING (row_id) WHERE split = 'train')
FROM @fitted_scaler
