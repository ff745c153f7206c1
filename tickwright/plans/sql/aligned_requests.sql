-- uses: distinct_requests, serving_bundles
SELECT request_id, model_name, bundle_id,
       [coalesce(features[term.feature], 0) FOR term IN terms] AS inputs,
       len([term FOR term IN terms IF features[term.feature] IS NULL])::INT AS n_missing,
       len([name FOR name IN map_keys(features)
            IF len([term FOR term IN terms IF term.feature = name]) = 0])::INT AS n_unused
FROM distinct_requests JOIN serving_bundles USING (model_name)
WHERE is_valid
