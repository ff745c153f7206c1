-- uses: baseline_runs
SELECT r.run_id, experiment, r.recency, r.start_time, r.model_type, r.rmse,
       r.run_id IS NOT DISTINCT FROM b.run_id AS is_baseline,
       CASE WHEN r.recency > 10 OR r.rmse IS NULL THEN NULL
            WHEN b.rmse IS NULL OR r.rmse < 0.95 * b.rmse THEN 'Improved'
            WHEN r.rmse > 1.05 * b.rmse THEN 'Degraded' ELSE 'Similar' END AS run_status,
       if(row_number() OVER best <= 3, row_number() OVER best, NULL)::INT AS podium
FROM run_headlines r LEFT JOIN baseline_runs b USING (experiment)
WHERE r.recency <= 20
WINDOW best AS (PARTITION BY experiment ORDER BY r.rmse NULLS LAST, r.recency)
