-- uses: ood_flags
WITH requests AS (
  SELECT request_id, model_name, ts,
         row_number() OVER (PARTITION BY model_name ORDER BY ts, request_id) AS step
  FROM distinct_requests WHERE is_valid
), states AS (
  SELECT f.model_name, feature, step, ood_ratio, count(*) OVER w AS n, sum(is_ood::INT) OVER w AS n_ood
  FROM ood_flags f JOIN requests USING (request_id)
  WINDOW w AS (PARTITION BY f.model_name, feature ORDER BY step)
), grid AS (
  SELECT * FROM requests LEFT JOIN (SELECT DISTINCT model_name, feature FROM states) USING (model_name)
)
SELECT request_id, g.model_name, ts, coalesce(sum(n), 0)::BIGINT AS total_values,
       coalesce(sum(n_ood), 0)::BIGINT AS ood_values,
       coalesce(ood_values / nullif(total_values, 0), 0) AS pooled_ratio,
       pooled_ratio > 0.1 AS drift_detected, avg(ood_ratio) AS mean_ood_ratio
FROM grid g
ASOF LEFT JOIN states s ON s.model_name = g.model_name AND s.feature = g.feature AND g.step >= s.step
GROUP BY request_id, g.model_name, ts
