-- "all_values" under "scaler".
SELECT row_id, position, scaler.feature, (CASE WHEN logged THEN ln(1 + abs(x)) ELSE x END - mean) / scale AS x
FROM (SELECT row_id, position, CASE WHEN isfinite(x) THEN x ELSE 0 END AS x FROM all_values)
JOIN scaler USING (position)
