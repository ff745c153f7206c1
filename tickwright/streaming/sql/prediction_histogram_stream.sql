-- uses: distinct_lines
SELECT model_name, bucket_no, upper_bound,
       count(*) FILTER (upper_bound IS NULL OR prediction <= upper_bound) AS cumulative_count,
       count(*) AS n_predictions, sum(prediction) AS sum_predictions,
       last(prediction ORDER BY ts, line_id) AS last_prediction
FROM (SELECT *, unnest(range(1, 13))::INT AS bucket_no,
             1000 * unnest([50, 60, 70, 80, 90, 95, 100, 105, 110, 120, 150]::DOUBLE[]) AS upper_bound
      FROM distinct_lines WHERE prediction IS NOT NULL)
GROUP BY ALL
