-- uses: ood_flags
SELECT model_name, time_bucket(INTERVAL 1 MINUTE, ts) + to_minutes(ahead) AS window_end,
       count(*) AS n_values, count(*) FILTER (is_ood) AS n_ood, n_ood / 300 AS ood_per_second
FROM (SELECT *, unnest(range(1, 6)) AS ahead FROM ood_flags)
GROUP BY model_name, window_end
