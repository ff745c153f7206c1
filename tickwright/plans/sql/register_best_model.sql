-- uses: run_headlines, model_versions
WITH best AS (
  SELECT experiment AS model_name, run_id FROM run_headlines WHERE test_rmse IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY test_rmse, start_time DESC, run_id) = 1
)
SELECT model_name,
       (SELECT count(*) + 1 FROM registry_events e
        WHERE e.model_name = best.model_name AND event_kind = 'register')::INT AS version_no,
       run_id, NULL::VARCHAR AS old_stage, 'Staging' AS new_stage
FROM best
UNION ALL
SELECT model_name, version_no, run_id, 'Staging', 'Archived'
FROM model_versions SEMI JOIN best USING (model_name) WHERE stage = 'Staging'
