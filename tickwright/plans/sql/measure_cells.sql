-- One row per bar and measure; x is the value if it is finite.
SELECT *, if(isfinite(cell), cell, NULL) AS x
FROM (SELECT coin_id, vs_currency, ts, unnest(['price', 'market_cap', 'volume']) AS column_name,
             unnest([price, market_cap, volume]) AS cell
      FROM market_bars)
