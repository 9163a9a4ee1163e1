WITH train_values AS (FROM @flow_values WHERE split = 'train')
FROM @fitted_scaler
