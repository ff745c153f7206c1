-- uses: measure_cells
WITH ranged AS (
  SELECT *, if(min(x) OVER measure = max(x) OVER measure, 0.5, 0) AS pad,
         min(x) OVER measure - pad AS lo, max(x) OVER measure + pad AS hi
  FROM measure_cells WHERE x IS NOT NULL
  WINDOW measure AS (PARTITION BY coin_id, vs_currency, column_name)
), binned AS (
  SELECT *, least(1 + floor((x - lo) / (hi - lo) * 50), 50)::INT AS bin_no FROM ranged
)
SELECT coin_id, vs_currency, column_name, bin_no, lo + (bin_no - 1) * (hi - lo) / 50 AS bin_low,
       (hi - lo) / 50 AS bin_width, count(*) AS n_values
FROM binned GROUP BY ALL
