-- uses: distinct_lines
SELECT model_name, http_method, endpoint, if(succeeded, 'success', 'error') AS request_status,
       count(*) AS n_requests, (sum(count(*)) OVER (PARTITION BY model_name))::BIGINT AS model_total
FROM distinct_lines GROUP BY model_name, http_method, endpoint, succeeded
