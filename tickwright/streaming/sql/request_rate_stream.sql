-- uses: windowed_lines
SELECT model_name, window_end, count(*) AS n_requests, count(*) FILTER (NOT succeeded) AS n_errors,
       n_errors / n_requests AS error_ratio,
       count(*) FILTER (endpoint = '/predict' AND succeeded) / 300 AS predict_success_rate,
       count(*) FILTER (endpoint = '/predict' AND NOT succeeded) / 300 AS predict_error_rate
FROM windowed_lines GROUP BY model_name, window_end
