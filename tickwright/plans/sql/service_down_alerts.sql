WITH ticks AS (
  SELECT model_name, time_bucket(INTERVAL 30 SECOND, max(ts)) AS final_tick,
         unnest(generate_series(time_bucket(INTERVAL 30 SECOND, min(ts)), max(ts), INTERVAL 30 SECOND))
           AS tick
  FROM access_log GROUP BY model_name
), breaches AS (
  SELECT model_name, final_tick, tick
  FROM ticks JOIN access_log USING (model_name)
  WHERE endpoint = '/metrics' AND status_code = 200 AND ts < tick
  GROUP BY model_name, final_tick, tick HAVING max(ts) < tick - INTERVAL 30 SECOND
), runs AS (
  SELECT *, tick - to_seconds(30 * row_number() OVER (PARTITION BY model_name ORDER BY tick)) AS run
  FROM breaches
)
SELECT model_name, 'service_down' AS rule_name, 'critical' AS severity, min(tick) AS pending_at,
       if(count(*) > 2, min(tick) + INTERVAL 1 MINUTE, NULL) AS firing_at,
       if(max(tick) < final_tick, max(tick) + INTERVAL 30 SECOND, NULL) AS resolved_at
FROM runs GROUP BY model_name, final_tick, run
