WITH all_values AS (FROM @flow_values), scaler AS (FROM @fit_flow_scaler)
FROM @scaled_values
