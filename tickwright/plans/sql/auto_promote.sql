-- uses: run_headlines, model_versions
WITH models AS (
  SELECT model_name,
         first(version_no ORDER BY test_rmse, version_no DESC) FILTER (test_rmse IS NOT NULL)
           AS best_version,
         min(test_rmse) AS best_rmse,
         max(version_no) FILTER (stage = 'Production') AS production_version,
         first(test_rmse ORDER BY version_no DESC) FILTER (stage = 'Production') AS production_rmse
  FROM model_versions LEFT JOIN run_headlines USING (run_id) GROUP BY model_name
)
SELECT *, abs(production_rmse - best_rmse) / abs(nullif(production_rmse, 0)) AS improvement,
       CASE WHEN best_version IS NULL THEN 'no_candidate'
            WHEN improvement < 0.01 THEN 'keep' ELSE 'promote' END AS decision
FROM models
