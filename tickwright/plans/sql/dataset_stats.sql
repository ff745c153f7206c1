-- uses: measure_cells
SELECT coin_id, vs_currency, column_name, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(x) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) * (min(x) < max(x))::INT AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM measure_cells GROUP BY ALL
