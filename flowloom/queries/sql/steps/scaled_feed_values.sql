WITH flows AS (FROM @feed_flows), all_values AS @measure_values, scaler AS (FROM @fit_flow_scaler)
FROM @scaled_values
