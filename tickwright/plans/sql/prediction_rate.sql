-- uses: distinct_lines
SELECT model_name, time_bucket(INTERVAL 1 MINUTE, ts) + to_minutes(ahead) AS window_end,
       count(*) AS n_predictions, n_predictions / 600 AS predictions_per_second
FROM (SELECT *, unnest(range(1, 11)) AS ahead FROM distinct_lines WHERE prediction IS NOT NULL)
GROUP BY model_name, window_end
