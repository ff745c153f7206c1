-- uses: model_versions
WITH ranked AS (
  SELECT model_name, version_no, stage, metrics,
         row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC) AS place
  FROM model_versions LEFT JOIN training_runs USING (run_id)
), paired AS (
  SELECT model_name, o.version_no AS old_version, n.version_no AS new_version,
         o.stage AS old_stage, n.stage AS new_stage, o.metrics AS earlier, n.metrics AS later,
         unnest(list_distinct(list_concat(map_keys(o.metrics), map_keys(n.metrics)))) AS metric_name
  FROM ranked o JOIN ranked n USING (model_name) WHERE o.place = 2 AND n.place = 1
)
SELECT model_name, metric_name, old_version, new_version, old_stage, new_stage,
       if(isfinite(earlier[metric_name]), earlier[metric_name], NULL) AS old_value,
       if(isfinite(later[metric_name]), later[metric_name], NULL) AS new_value,
       new_value - old_value AS difference
FROM paired
