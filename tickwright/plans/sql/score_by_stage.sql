-- uses: distinct_requests, latest_by_stage, bundle_terms
WITH models AS (
  SELECT model_name, stage, version_no, bundle_id, intercept
  FROM latest_by_stage JOIN model_bundles USING (model_name, run_id)
  WHERE stage IN ('Production', 'Staging')
  QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY saved_at DESC, bundle_id DESC) = 1
)
SELECT request_id, stage, model_name, version_no, bundle_id,
       intercept + coalesce(sum(weight * (coalesce(features[feature], 0) - center) / spread), 0)
         AS prediction
FROM distinct_requests JOIN models USING (model_name) LEFT JOIN bundle_terms USING (bundle_id)
WHERE is_valid
GROUP BY request_id, stage, model_name, version_no, bundle_id, intercept
