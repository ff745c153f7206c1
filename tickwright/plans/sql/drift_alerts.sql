-- uses: ood_flags
WITH ticks AS (
  SELECT model_name, unnest(generate_series(
           time_bucket(INTERVAL 1 MINUTE, min(ts)), max(ts), INTERVAL 1 MINUTE)) AS tick
  FROM ood_flags GROUP BY model_name
), seen AS (
  SELECT model_name, tick, feature, count(*) AS n, count(*) FILTER (is_ood) AS n_ood,
         count(*) FILTER (is_ood AND epoch_us(tick) - epoch_us(ts) <= 300000000) AS n_recent
  FROM ticks JOIN ood_flags USING (model_name) WHERE ts < tick GROUP BY ALL
), breaches AS (
  SELECT model_name, 'high_ood_ratio' AS rule_name, feature, 10 AS hold_minutes, tick
  FROM seen WHERE n_ood / n > 0.15
  UNION ALL
  SELECT model_name, 'drift_detected', '', 5, tick
  FROM seen GROUP BY model_name, tick HAVING sum(n_ood) / sum(n) > 0.1
  UNION ALL
  SELECT model_name, 'high_mean_ood_ratio', '', 10, tick
  FROM seen GROUP BY model_name, tick HAVING round(avg(n_ood / n), 9) > 0.15
  UNION ALL
  SELECT model_name, 'ood_spike', '', 5, tick
  FROM seen GROUP BY model_name, tick HAVING sum(n_recent) > 3000
), runs AS (
  SELECT *, tick - to_minutes(row_number() OVER (
           PARTITION BY model_name, rule_name, feature ORDER BY tick)) AS run
  FROM breaches
  JOIN (SELECT model_name, max(tick) AS final_tick FROM ticks GROUP BY ALL) USING (model_name)
)
SELECT model_name, rule_name, feature, 'warning' AS severity, min(tick) AS pending_at,
       if(count(*) > hold_minutes, min(tick) + to_minutes(hold_minutes), NULL) AS firing_at,
       if(max(tick) < final_tick, max(tick) + INTERVAL 1 MINUTE, NULL) AS resolved_at
FROM runs GROUP BY model_name, rule_name, feature, hold_minutes, final_tick, run
