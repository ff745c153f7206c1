-- uses: feature_cells, bundle_terms
-- Every feature row, scored by its series' newest bundle.
WITH newest AS (
  SELECT coin_id, vs_currency, bundle_id, model_type, intercept FROM model_bundles
  QUALIFY row_number() OVER (
    PARTITION BY coin_id, vs_currency ORDER BY saved_at DESC, bundle_id DESC) = 1
)
SELECT coin_id, vs_currency, row_no, bundle_id, model_type,
       intercept + coalesce(sum(weight * (coalesce(x, 0) - center) / spread ORDER BY feature), 0)
         AS prediction
FROM numbered_bars JOIN newest USING (coin_id, vs_currency)
LEFT JOIN bundle_terms USING (bundle_id)
LEFT JOIN (SELECT *, column_name AS feature FROM feature_cells
           WHERE NOT starts_with(column_name, 'target_'))
  USING (coin_id, vs_currency, row_no, feature)
GROUP BY coin_id, vs_currency, row_no, bundle_id, model_type, intercept
