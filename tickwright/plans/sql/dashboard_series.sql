-- uses: request_rate_stream, latency_quantiles_stream
WITH ticks AS (
  SELECT model_name, last_mark + to_seconds(30 * unnest(range(-118, 2))) AS window_end
  FROM (SELECT model_name, time_bucket(INTERVAL 30 SECOND, max(ts)) AS last_mark
        FROM distinct_lines GROUP BY ALL)
), predictions AS (
  SELECT model_name, window_end, arg_max(prediction, (ts, line_id)) AS prediction
  FROM ticks JOIN distinct_lines USING (model_name)
  WHERE ts < window_end AND prediction IS NOT NULL GROUP BY ALL
)
SELECT model_name, window_end AS tick,
       unnest(['latency_p50', 'latency_p95', 'latency_p99', 'predict_success_rate',
               'predict_error_rate', 'last_prediction']) AS panel,
       unnest([p50, p95, p99, coalesce(predict_success_rate, 0), coalesce(predict_error_rate, 0),
               prediction]) AS value
FROM ticks
LEFT JOIN latency_quantiles_stream USING (model_name, window_end)
LEFT JOIN request_rate_stream USING (model_name, window_end)
LEFT JOIN predictions USING (model_name, window_end)
