-- uses: regression_metrics
SELECT coin_id, vs_currency, model_type, n_pairs, rmse, mae,
       (row_number() OVER (PARTITION BY coin_id, vs_currency ORDER BY rmse, model_type))::INT
         AS model_rank
FROM regression_metrics
