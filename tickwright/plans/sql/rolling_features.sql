-- uses: numbered_bars
WITH full_windows AS (
  SELECT coin_id, vs_currency, row_no, ts,
         if(count(price) OVER w6 = 6, list(price) OVER w6, NULL) AS price_6,
         if(count(volume) OVER w6 = 6, list(volume) OVER w6, NULL) AS volume_6,
         if(count(market_cap) OVER w6 = 6, list(market_cap) OVER w6, NULL) AS market_cap_6,
         if(count(price) OVER w12 = 12, list(price) OVER w12, NULL) AS price_12,
         if(count(volume) OVER w12 = 12, list(volume) OVER w12, NULL) AS volume_12,
         if(count(market_cap) OVER w12 = 12, list(market_cap) OVER w12, NULL) AS market_cap_12,
         if(count(price) OVER w24 = 24, list(price) OVER w24, NULL) AS price_24,
         if(count(volume) OVER w24 = 24, list(volume) OVER w24, NULL) AS volume_24,
         if(count(market_cap) OVER w24 = 24, list(market_cap) OVER w24, NULL) AS market_cap_24
  FROM numbered_bars
  WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY row_no),
         w6 AS (w ROWS 5 PRECEDING), w12 AS (w ROWS 11 PRECEDING), w24 AS (w ROWS 23 PRECEDING)
)
SELECT coin_id, vs_currency, row_no, ts,
       list_avg(price_6) AS price_rolling_mean_6h,
       list_stddev_samp(price_6) AS price_rolling_std_6h,
       list_min(price_6) AS price_rolling_min_6h,
       list_max(price_6) AS price_rolling_max_6h,
       list_avg(volume_6) AS volume_rolling_mean_6h,
       list_stddev_samp(volume_6) AS volume_rolling_std_6h,
       list_avg(market_cap_6) AS market_cap_rolling_mean_6h,
       list_avg(price_12) AS price_rolling_mean_12h,
       list_stddev_samp(price_12) AS price_rolling_std_12h,
       list_min(price_12) AS price_rolling_min_12h,
       list_max(price_12) AS price_rolling_max_12h,
       list_avg(volume_12) AS volume_rolling_mean_12h,
       list_stddev_samp(volume_12) AS volume_rolling_std_12h,
       list_avg(market_cap_12) AS market_cap_rolling_mean_12h,
       list_avg(price_24) AS price_rolling_mean_24h,
       list_stddev_samp(price_24) AS price_rolling_std_24h,
       list_min(price_24) AS price_rolling_min_24h,
       list_max(price_24) AS price_rolling_max_24h,
       list_avg(volume_24) AS volume_rolling_mean_24h,
       list_stddev_samp(volume_24) AS volume_rolling_std_24h,
       list_avg(market_cap_24) AS market_cap_rolling_mean_24h
FROM full_windows
