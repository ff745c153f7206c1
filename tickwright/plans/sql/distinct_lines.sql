SELECT DISTINCT line_id, model_name, ts, http_method, endpoint, status_code,
       coalesce(status_code < 400, false) AS succeeded,
       if(isfinite(duration_s), duration_s, NULL) AS duration_s,
       if(isfinite(prediction), prediction, NULL) AS prediction
FROM access_log
