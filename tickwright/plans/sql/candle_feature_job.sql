-- uses: distinct_candles
WITH built AS (
  SELECT coin_id, vs_currency, ts, price, lag(price, 1, price) OVER w AS open_price, high, low,
         price AS close_price, volume, market_cap, abs(price - open_price) AS abs_move,
         high - low AS price_range, 100 * price_range / nullif(price, 0) AS price_range_pct,
         volume / nullif(price, 0) AS volume_price_ratio,
         avg(price) OVER (w ROWS 6 PRECEDING) AS ma_7,
         avg(price) OVER (w ROWS 13 PRECEDING) AS ma_14,
         avg(price) OVER (w ROWS 29 PRECEDING) AS ma_30,
         list_stddev_samp(list(price) OVER (w ROWS 6 PRECEDING)) AS volatility_7d,
         list_stddev_samp(list(price) OVER (w ROWS 13 PRECEDING)) AS volatility_14d,
         lead(price) OVER w AS target_price
  FROM distinct_candles
  WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY ts)
)
SELECT * FROM built WHERE COLUMNS(*) IS NOT NULL
