SELECT DISTINCT *, y_true - y_pred AS e
FROM forecast_pairs
WHERE isfinite(y_true) AND isfinite(y_pred)
