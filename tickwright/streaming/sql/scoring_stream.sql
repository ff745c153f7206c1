-- uses: ood_flags, serving_bundles, bundle_terms
WITH scored AS (
  SELECT request_id, bundle_id,
         intercept + coalesce(sum(weight * (coalesce(features[feature], 0) - center) / spread), 0)
           AS prediction
  FROM distinct_requests JOIN serving_bundles USING (model_name) LEFT JOIN bundle_terms USING (bundle_id)
  WHERE is_valid GROUP BY request_id, bundle_id, intercept
), flagged AS (
  SELECT request_id, count(*)::INT AS n FROM ood_flags WHERE is_ood GROUP BY ALL
)
SELECT request_id, model_name, ts,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN bundle_id IS NULL THEN 'no_model' ELSE 'scored' END
         AS outcome,
       bundle_id, prediction, if(outcome = 'scored', coalesce(n, 0), NULL) AS n_ood
FROM distinct_requests LEFT JOIN scored USING (request_id) LEFT JOIN flagged USING (request_id)
WHERE features IS NOT NULL OR instances IS NULL
