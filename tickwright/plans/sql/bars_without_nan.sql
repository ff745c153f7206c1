SELECT coin_id, vs_currency, ts,
       if(isnan(price), NULL, price) AS price,
       if(isnan(market_cap), NULL, market_cap) AS market_cap,
       if(isnan(volume), NULL, volume) AS volume,
       extraction_time
FROM market_bars
