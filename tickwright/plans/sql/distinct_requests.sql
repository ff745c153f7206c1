SELECT *, coalesce(len([v FOR v IN map_values(features) IF isfinite(v)]) = cardinality(features), false)
            AS is_valid
FROM scoring_requests
QUALIFY row_number() OVER (PARTITION BY request_id) = 1
