-- uses: request_values
SELECT model_name, feature, low_bound IS NOT NULL AS has_range, count(*) AS n_values,
       count(*) FILTER (x < low_bound) AS n_below, count(*) FILTER (x > high_bound) AS n_above,
       avg(range_ood::INT) AS range_ood_ratio
FROM request_values GROUP BY ALL
