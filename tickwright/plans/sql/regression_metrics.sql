-- uses: usable_forecasts
SELECT coin_id, vs_currency, model_type, count(*) AS n_pairs,
       sqrt(avg(e * e ORDER BY ts)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN count(*) = 1 THEN NULL WHEN min(y_true) = max(y_true) THEN bool_and(e = 0)::DOUBLE
            ELSE 1 - avg(e * e) / var_pop(y_true) END AS r2,
       100 * avg(abs(e) / greatest(abs(y_true), pow(2, -52))) AS mape,
       100 * avg(abs(e / nullif(y_true, 0))) AS mape_nonzero
FROM usable_forecasts GROUP BY ALL
