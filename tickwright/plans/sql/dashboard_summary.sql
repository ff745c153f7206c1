-- uses: dashboard_series
SELECT model_name, panel, count(value)::INT AS n_points, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value,
       last(value ORDER BY tick) FILTER (value IS NOT NULL) AS latest_value
FROM dashboard_series GROUP BY ALL
