-- uses: distinct_requests
SELECT *, coalesce(x NOT BETWEEN low_bound AND high_bound, false) AS range_ood
FROM (SELECT request_id, model_name, reset_no, ts, unnest(map_keys(features)) AS feature,
             unnest(map_values(features)) AS x
      FROM distinct_requests WHERE is_valid)
LEFT JOIN feature_ranges USING (feature)
