-- uses: feature_table, time_split, series_predictions
WITH scored AS (
  SELECT coin_id, vs_currency, bundle_id, model_type, target_price_1h AS y, y - prediction AS e,
         sign(y - lag(target_price_1h) OVER w) = sign(prediction - lag(prediction) OVER w) AS agrees
  FROM feature_table JOIN time_split USING (coin_id, vs_currency, row_no)
  JOIN series_predictions USING (coin_id, vs_currency, row_no)
  WHERE split_name = 'test'
  WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY row_no)
)
SELECT coin_id, vs_currency, bundle_id, model_type, count(*) AS n_test,
       sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN count(*) = 1 THEN NULL WHEN min(y) = max(y) THEN bool_and(e = 0)::DOUBLE
            ELSE 1 - avg(e * e) / var_pop(y) END AS r2,
       100 * avg(abs(e) / greatest(abs(y), pow(2, -52))) AS mape,
       avg(e * e) AS mse, avg(e) AS mean_error, stddev_pop(e) AS std_error, max(abs(e)) AS max_error,
       median(abs(e)) AS median_error, 100 * avg(agrees::INT) AS directional_accuracy
FROM scored GROUP BY ALL
