SELECT run_id, experiment, start_time, coalesce(params['model_type'], 'Unknown') AS model_type,
       if(isfinite(metrics['rmse']), metrics['rmse'], NULL) AS rmse,
       if(isfinite(metrics['r2']), metrics['r2'], NULL) AS r2,
       if(isfinite(metrics['test_rmse']), metrics['test_rmse'], NULL) AS test_rmse,
       (row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id))::INT AS recency
FROM training_runs
