SELECT coin_id, vs_currency, ts,
       if(isfinite(price), price, NULL) AS price,
       if(isfinite(market_cap), market_cap, NULL) AS market_cap,
       if(isfinite(volume), volume, NULL) AS volume,
       extraction_time
FROM market_bars
