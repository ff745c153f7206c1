-- uses: alert_log_stream
WITH firing AS (
  SELECT model_name, alert_name, coalesce(severity, 'unknown') AS severity, ts, webhook_id
  FROM alert_log_stream WHERE alert_status = 'firing'
), paused AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY model_name, alert_name, severity ORDER BY ts)
                 + INTERVAL 5 MINUTE AS after_pause
  FROM firing
), grouped AS (
  SELECT *, count(*) FILTER (after_pause)
              OVER (PARTITION BY model_name, alert_name, severity ORDER BY ts) AS incident
  FROM paused
)
SELECT model_name, alert_name, severity, min(ts) AS first_at, max(ts) AS last_at,
       count(*) AS n_alerts, count(DISTINCT webhook_id) AS n_webhooks
FROM grouped GROUP BY model_name, alert_name, severity, incident
