-- uses: ood_flags
WITH ticks AS (
  SELECT model_name, last_minute + to_minutes(unnest(range(-58, 2))) AS tick
  FROM (SELECT model_name, time_bucket(INTERVAL 1 MINUTE, max(ts)) AS last_minute
        FROM ood_flags GROUP BY ALL)
)
SELECT model_name, feature, tick, max(ts) AS seen_at,
       arg_max(feature_value, step) AS feature_value, arg_max(ood_ratio, step) AS ood_ratio
FROM weighted_history JOIN ticks USING (model_name)
WHERE epoch IS NULL AND ts < tick GROUP BY ALL
