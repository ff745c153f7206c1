WITH ticks AS (
  SELECT model_name, time_bucket(INTERVAL 1 MINUTE, max(ts)) AS final_tick,
         unnest(generate_series(time_bucket(INTERVAL 1 MINUTE, min(ts)), max(ts), INTERVAL 1 MINUTE))
           AS tick
  FROM access_log GROUP BY model_name
), latest AS (
  SELECT model_name, final_tick, tick, max(ts) AS predicted_at,
         arg_max(prediction, (ts, line_id)) AS prediction
  FROM ticks JOIN access_log USING (model_name)
  WHERE isfinite(prediction) AND ts < tick GROUP BY ALL
), breaches AS (
  SELECT *, 'no_predictions' AS rule_name, 'info' AS severity, 15 AS hold_minutes
  FROM latest WHERE predicted_at < tick - INTERVAL 10 MINUTE
  UNION ALL
  SELECT *, 'unusual_predictions', 'warning', 5 FROM latest WHERE abs(prediction - 95000) > 25000
), runs AS (
  SELECT *, tick - to_minutes(row_number() OVER (PARTITION BY model_name, rule_name ORDER BY tick))
              AS run
  FROM breaches
)
SELECT model_name, rule_name, severity, min(tick) AS pending_at,
       if(count(*) > hold_minutes, min(tick) + to_minutes(hold_minutes), NULL) AS firing_at,
       if(max(tick) < final_tick, max(tick) + INTERVAL 1 MINUTE, NULL) AS resolved_at
FROM runs GROUP BY model_name, rule_name, severity, hold_minutes, final_tick, run
