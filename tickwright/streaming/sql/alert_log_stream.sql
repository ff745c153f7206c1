WITH parsed AS (
  SELECT DISTINCT webhook_id, model_name, ts,
         CASE WHEN json_valid(payload) THEN payload::JSON END AS body
  FROM alert_webhooks
), accepted AS (
  SELECT *, json_extract(body, '$.alerts[*]') AS alerts FROM parsed
  WHERE json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.alerts'), 'ARRAY') = 'ARRAY'
    AND len([t FOR t IN json_type(body, '$.alerts[*]') IF t != 'OBJECT']) = 0
), numbered AS (
  SELECT *, unnest(if(len(alerts) = 0, [0], range(1, len(alerts) + 1)))::INT AS alert_no FROM accepted
)
SELECT webhook_id, alert_no, model_name, ts, coalesce(body ->> '$.status', '') AS webhook_status,
       alerts[alert_no] ->> '$.status' AS alert_status,
       if(alert_no > 0, coalesce(alerts[alert_no] ->> '$.labels.alertname', 'unknown'), NULL)
         AS alert_name,
       alerts[alert_no] ->> '$.labels.severity' AS severity,
       if(alert_no > 0, coalesce(alerts[alert_no] ->> '$.annotations.summary', 'No summary'), NULL)
         AS summary
FROM numbered
