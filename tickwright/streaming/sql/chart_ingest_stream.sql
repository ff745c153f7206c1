-- uses: chart_to_bars
SELECT coin_id, vs_currency, ts, price, market_cap, volume, extraction_time, response_id
FROM chart_to_bars
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY coin_id, vs_currency, ts
  ORDER BY extraction_time DESC, response_id DESC, point_no DESC
) = 1
