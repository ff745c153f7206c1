-- uses: serving_bundles
SELECT model_name, bundle_id, model_type, saved_at, len(terms)::INT AS n_features,
       coalesce(array_to_string([term.feature FOR term IN terms], ','), '') AS feature_names,
       if(isfinite(metrics['rmse']), metrics['rmse'], NULL) AS rmse,
       if(isfinite(metrics['r2']), metrics['r2'], NULL) AS r2, n_bundles
FROM serving_bundles
