-- uses: distinct_candles
WITH bases AS (
  SELECT coin_id, vs_currency, price AS base, market_cap / price AS supply
  FROM distinct_candles WHERE price > 0
  QUALIFY ts = min(ts) OVER (PARTITION BY coin_id, vs_currency)
)
SELECT coin_id, vs_currency, ts,
       base * exp(sum(coalesce(reported_return, 0)) OVER w) AS log_path_price,
       base * product(1 + coalesce(reported_return, 0)) OVER w AS simple_path_price,
       log_path_price * supply AS path_market_cap
FROM distinct_candles LEFT JOIN bases USING (coin_id, vs_currency)
WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY ts)
