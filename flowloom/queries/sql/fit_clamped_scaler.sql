WITH train_values AS (FROM @clamped_values WHERE split = 'train')
SELECT feature, position, train_low, train_high, other_low, other_high, logged, mean, scale
FROM @fitted_scaler
JOIN (SELECT DISTINCT position, train_low, train_high, other_low, other_high FROM train_values) USING (position)
