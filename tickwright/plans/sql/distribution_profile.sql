-- uses: measure_cells
WITH centred AS (
  SELECT *, x - favg(x) OVER (PARTITION BY coin_id, vs_currency, column_name) AS d FROM measure_cells
), moments AS (
  SELECT coin_id, vs_currency, column_name,
         count(*) FILTER (cell IS NULL OR isnan(cell)) AS n_missing,
         count(*) FILTER (isinf(cell)) AS n_infinite, count(x) AS n_values,
         count(DISTINCT x) AS n_distinct, count(*) FILTER (x = 0) AS n_zero,
         count(*) FILTER (x < 0) AS n_negative,
         quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.95) AS p95,
         count(x)::DOUBLE AS n, avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4
  FROM centred GROUP BY ALL
)
SELECT * EXCLUDE (n, m2, m3, m4),
       CASE WHEN n < 3 THEN NULL WHEN n_distinct = 1 THEN 0
            ELSE sqrt(n * (n - 1)) / (n - 2) * m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN n_distinct = 1 THEN 0
            ELSE (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (m4 / (m2 * m2) - 3) + 6) END AS kurtosis
FROM moments
