-- uses: request_values
-- Walks each feature's values one by one: once across resets (epoch null), and once per reset.
WITH RECURSIVE steps AS MATERIALIZED (
  SELECT *, dense_rank() OVER (ORDER BY model_name, feature, epoch) AS walk,
         row_number() OVER (PARTITION BY model_name, feature, epoch ORDER BY ts, request_id) AS step
  FROM (SELECT *, unnest([NULL, reset_no]) AS epoch FROM request_values)
), states AS (
  SELECT walk, step, x AS m, 0::DOUBLE AS s, false AS z_ood FROM steps WHERE step = 1
  UNION ALL
  SELECT v.walk, v.step, if(x = m, m, 0.99 * m + 0.01 * x),
         sqrt(0.99 * s * s + 0.01 * (x - m) * (x - m)),
         coalesce(abs(x - m) / nullif(s, 0) > 3, false)
  FROM states p JOIN steps v ON v.walk = p.walk AND v.step = p.step + 1
)
SELECT request_id, feature, model_name, epoch, ts, step, x AS feature_value, range_ood, z_ood,
       range_ood OR z_ood AS is_ood, m AS ew_mean, s AS ew_std,
       avg((range_ood OR z_ood)::INT) OVER (PARTITION BY walk ORDER BY step) AS ood_ratio
FROM steps JOIN states USING (walk, step)
