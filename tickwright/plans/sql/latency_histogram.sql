-- uses: distinct_lines
SELECT model_name, http_method, endpoint, bucket_no, upper_bound,
       count(*) FILTER (upper_bound IS NULL OR duration_s <= upper_bound) AS cumulative_count,
       count(*) AS n_requests, sum(duration_s) AS sum_seconds
FROM (SELECT *, unnest(range(1, 14))::INT AS bucket_no,
             unnest([0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 10]::DOUBLE[])
               AS upper_bound
      FROM distinct_lines WHERE duration_s IS NOT NULL)
GROUP BY ALL
