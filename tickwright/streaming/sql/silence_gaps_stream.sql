WITH signals AS (
  SELECT model_name, 'heartbeat' AS signal_name, 60 AS allowed, ts
  FROM access_log WHERE endpoint = '/metrics' AND status_code = 200
  UNION
  SELECT model_name, 'prediction', 600, ts FROM access_log WHERE isfinite(prediction)
), pauses AS (
  SELECT *, lead(ts) OVER (PARTITION BY model_name, signal_name ORDER BY ts) AS gap_end
  FROM signals
  JOIN (SELECT model_name, max(ts) AS log_end FROM access_log GROUP BY ALL) USING (model_name)
)
SELECT model_name, signal_name, ts AS gap_start, gap_end,
       (epoch_us(coalesce(gap_end, log_end)) - epoch_us(ts)) / 1e6 AS gap_seconds
FROM pauses WHERE gap_seconds > allowed
