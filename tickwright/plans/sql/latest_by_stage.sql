-- uses: model_versions
SELECT model_name, stage, version_no, run_id, created_at, count(*) OVER in_stage AS n_versions,
       version_no = max(version_no) OVER (PARTITION BY model_name) AS is_newest
FROM model_versions
WINDOW in_stage AS (PARTITION BY model_name, stage)
QUALIFY version_no = max(version_no) OVER in_stage
