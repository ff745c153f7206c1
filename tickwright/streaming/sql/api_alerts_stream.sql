-- uses: request_rate_stream, latency_quantiles_stream
WITH breaches AS (
  SELECT model_name, 'high_latency' AS rule_name, 'warning' AS severity, 2 AS hold_minutes,
         window_end AS tick
  FROM latency_quantiles_stream WHERE p95 > 0.5
  UNION ALL
  SELECT model_name, 'critical_latency', 'critical', 1, window_end
  FROM latency_quantiles_stream WHERE p99 > 1
  UNION ALL
  SELECT model_name, 'high_error_rate', 'warning', 5, window_end
  FROM request_rate_stream WHERE error_ratio > 0.05
), runs AS (
  SELECT *, tick - to_seconds(30 * row_number() OVER (
           PARTITION BY model_name, rule_name ORDER BY tick)) AS run
  FROM breaches
  JOIN (SELECT model_name, time_bucket(INTERVAL 30 SECOND, max(ts)) AS final_tick
        FROM access_log GROUP BY ALL) USING (model_name)
  WHERE tick <= final_tick
)
SELECT model_name, rule_name, severity, min(tick) AS pending_at,
       if(count(*) > 2 * hold_minutes, min(tick) + to_minutes(hold_minutes), NULL) AS firing_at,
       if(max(tick) < final_tick, max(tick) + INTERVAL 30 SECOND, NULL) AS resolved_at
FROM runs GROUP BY model_name, rule_name, severity, hold_minutes, final_tick, run
