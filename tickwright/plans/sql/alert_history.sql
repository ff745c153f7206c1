-- uses: alert_log_stream
SELECT webhook_id, alert_no, model_name,
       (dense_rank() OVER (PARTITION BY model_name ORDER BY ts DESC, webhook_id DESC))::INT AS recency,
       ts, webhook_status, alert_name, summary
FROM alert_log_stream QUALIFY recency <= 100
