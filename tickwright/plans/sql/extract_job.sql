-- uses: chart_to_bars, chart_fetches, distinct_candles
SELECT *, 'primary' AS data_source FROM chart_to_bars
UNION ALL
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY ts) - 1)::INT,
       coin_id, vs_currency, ts, price, market_cap, volume, fetched_at, data_source
FROM chart_fetches JOIN distinct_candles USING (coin_id, vs_currency)
WHERE data_source = 'substitute'
  AND ts BETWEEN fetched_at - to_hours(24 * lookback_days) AND fetched_at
