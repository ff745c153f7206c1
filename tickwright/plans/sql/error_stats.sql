-- uses: usable_forecasts
WITH steps AS (
  SELECT *, sign(y_true - lag(y_true) OVER w) = sign(y_pred - lag(y_pred) OVER w) AS agrees
  FROM usable_forecasts
  WINDOW w AS (PARTITION BY coin_id, vs_currency, model_type ORDER BY ts)
)
SELECT coin_id, vs_currency, model_type, count(*) AS n_pairs, avg(e * e) AS mse, avg(e) AS mean_error,
       if(min(e) = max(e), 0, stddev_pop(e)) AS std_error, max(abs(e)) AS max_error,
       median(abs(e)) AS median_error, 100 * avg(agrees::INT) AS directional_accuracy
FROM steps GROUP BY ALL
