-- uses: distinct_requests, serving_bundles, bundle_terms
WITH bodies AS (
  SELECT request_id, model_name, unnest(range(len(instances)))::INT AS instance_no,
         unnest(instances) AS body
  FROM distinct_requests WHERE features IS NULL
), accepted AS (
  SELECT * FROM bodies
  QUALIFY bool_and(coalesce(len([v FOR v IN map_values(body) IF isfinite(v)]) = cardinality(body), false))
          OVER (PARTITION BY request_id)
)
SELECT request_id, instance_no, model_name, bundle_id,
       intercept + coalesce(sum(weight * (coalesce(body[feature], 0) - center) / spread), 0)
         AS prediction,
       (count(weight) - count(body[feature]))::INT AS n_missing
FROM accepted JOIN serving_bundles USING (model_name) LEFT JOIN bundle_terms USING (bundle_id)
GROUP BY request_id, instance_no, model_name, bundle_id, intercept
