-- uses: bars_without_nan
SELECT * FROM bars_without_nan
QUALIFY extraction_time = max(extraction_time) OVER (PARTITION BY coin_id, vs_currency)
