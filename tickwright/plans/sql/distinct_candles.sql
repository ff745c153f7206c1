SELECT DISTINCT coin_id, vs_currency, ts,
       if(isfinite(price), price, NULL) AS price,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(volume), volume, NULL) AS volume,
       if(isfinite(market_cap), market_cap, NULL) AS market_cap,
       if(isfinite(reported_return), reported_return, NULL) AS reported_return
FROM candle_bars
