-- uses: feature_table
WITH new_rows AS (
  SELECT coin_id, vs_currency, row_no FROM numbered_bars
  QUALIFY extraction_time = max(extraction_time) OVER (PARTITION BY coin_id, vs_currency)
), starts AS (
  SELECT coin_id, vs_currency, min(row_no) AS first_new FROM new_rows GROUP BY ALL
)
SELECT f.* FROM feature_table f JOIN starts USING (coin_id, vs_currency) WHERE row_no >= first_new - 1
