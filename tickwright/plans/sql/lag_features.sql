-- uses: numbered_bars
SELECT coin_id, vs_currency, row_no, ts, price, volume,
       lag(price, 1) OVER w AS price_lag_1h, lag(volume, 1) OVER w AS volume_lag_1h,
       price - price_lag_1h AS price_change_1h,
       filled / nullif(lag(filled, 1) OVER w, 0) - 1 AS price_pct_change_1h,
       lag(price, 3) OVER w AS price_lag_3h, lag(volume, 3) OVER w AS volume_lag_3h,
       price - price_lag_3h AS price_change_3h,
       filled / nullif(lag(filled, 3) OVER w, 0) - 1 AS price_pct_change_3h,
       lag(price, 6) OVER w AS price_lag_6h, lag(volume, 6) OVER w AS volume_lag_6h,
       price - price_lag_6h AS price_change_6h,
       filled / nullif(lag(filled, 6) OVER w, 0) - 1 AS price_pct_change_6h,
       lag(price, 12) OVER w AS price_lag_12h, lag(volume, 12) OVER w AS volume_lag_12h,
       price - price_lag_12h AS price_change_12h,
       filled / nullif(lag(filled, 12) OVER w, 0) - 1 AS price_pct_change_12h,
       lag(price, 24) OVER w AS price_lag_24h, lag(volume, 24) OVER w AS volume_lag_24h,
       price - price_lag_24h AS price_change_24h,
       filled / nullif(lag(filled, 24) OVER w, 0) - 1 AS price_pct_change_24h
FROM numbered_bars
WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY row_no)
