-- uses: usable_forecasts
SELECT coin_id, vs_currency, model_type, ts,
       row_number() OVER (PARTITION BY coin_id, vs_currency, model_type ORDER BY ts) - 1 AS step_no,
       y_true, y_pred, e AS residual
FROM usable_forecasts
