-- uses: weighted_history
WITH resets AS (
  SELECT model_name, max(reset_no) AS newest FROM distinct_requests WHERE is_valid GROUP BY ALL
)
SELECT model_name, epoch AS reset_no, feature, count(*) AS total_count,
       count(*) FILTER (is_ood) AS ood_count, avg(is_ood::INT) AS ood_ratio,
       arg_max(feature_value, step) AS latest_value, max(ts) AS latest_ts,
       arg_max(ew_mean, step) AS ew_mean, arg_max(ew_std, step) AS ew_std, epoch = newest AS is_current
FROM weighted_history JOIN resets USING (model_name)
WHERE epoch IS NOT NULL GROUP BY model_name, epoch, feature, newest
