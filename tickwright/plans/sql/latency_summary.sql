-- uses: distinct_lines
SELECT model_name, count(*) AS n_requests, count(*) FILTER (status_code = 200) AS n_success,
       n_requests - n_success AS n_failed,
       1000 * avg(duration_s) FILTER (status_code = 200) AS mean_latency_ms,
       1000 * max(duration_s) FILTER (status_code = 200) AS max_latency_ms
FROM distinct_lines WHERE http_method = 'POST' AND endpoint = '/predict' GROUP BY model_name
