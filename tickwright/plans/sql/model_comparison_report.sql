-- uses: baseline_runs
SELECT experiment, l.run_id AS latest_run_id, b.run_id AS baseline_run_id,
       l.rmse AS latest_rmse, b.rmse AS baseline_rmse,
       CASE WHEN l.rmse IS NULL OR b.rmse IS NULL THEN NULL WHEN b.rmse <= 0 THEN 0
            ELSE (l.rmse - b.rmse) / b.rmse * 100 END AS rmse_change_pct,
       CASE WHEN rmse_change_pct < -5 THEN 'Improved' WHEN rmse_change_pct <= 5 THEN 'Stable'
            WHEN rmse_change_pct > 5 THEN 'Degraded' END AS rmse_trend,
       l.r2 - b.r2 AS r2_change,
       CASE WHEN r2_change > 0.01 THEN 'Improved' WHEN r2_change >= -0.01 THEN 'Stable'
            WHEN r2_change < -0.01 THEN 'Decreased' END AS r2_trend,
       CASE WHEN b.run_id IS NULL THEN 'FIRST RUN' WHEN rmse_change_pct < -5 THEN 'DEPLOY'
            WHEN rmse_change_pct < 0 THEN 'APPROVE' WHEN rmse_change_pct < 5 THEN 'REVIEW'
            ELSE 'REJECT' END AS recommendation
FROM run_headlines l LEFT JOIN baseline_runs b USING (experiment)
WHERE l.recency = 1
