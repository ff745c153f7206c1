-- uses: feature_table, feature_cells
WITH numeric_columns AS (
  SELECT column_name FROM (DESCRIBE SELECT * FROM all_feature_rows)
  WHERE column_type IN ('DOUBLE', 'INTEGER')
), cells AS (
  SELECT * FROM feature_cells SEMI JOIN feature_table USING (coin_id, vs_currency, row_no)
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM numeric_columns LEFT JOIN cells USING (column_name)
GROUP BY ALL
