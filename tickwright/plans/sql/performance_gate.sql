-- uses: run_headlines
WITH latest AS (
  SELECT experiment, run_id, rmse, r2,
         min(rmse) FILTER (recency BETWEEN 2 AND 10) OVER (PARTITION BY experiment) AS baseline_rmse
  FROM run_headlines QUALIFY recency = 1
)
SELECT *, CASE WHEN baseline_rmse > 0 THEN (rmse - baseline_rmse) / baseline_rmse * 100 END
            AS degradation_pct,
       coalesce(rmse <= 500, false) AS rmse_ok, coalesce(r2 >= 0.7, false) AS r2_ok,
       coalesce(baseline_rmse, 0) <= 0 OR coalesce(degradation_pct <= 10, false) AS degradation_ok,
       rmse_ok AND r2_ok AND degradation_ok AS passed
FROM latest
