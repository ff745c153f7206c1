-- uses: feature_table, feature_cells
SELECT coin_id, vs_currency, column_name, count(*) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM feature_cells SEMI JOIN feature_table USING (coin_id, vs_currency, row_no)
WHERE column_name = 'price' OR starts_with(column_name, 'target_')
GROUP BY ALL
