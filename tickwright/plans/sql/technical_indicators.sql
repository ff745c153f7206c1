-- uses: lag_features, rolling_features
SELECT coin_id, vs_currency, row_no, lag_features.ts,
       price_rolling_std_6h / nullif(price_rolling_mean_6h, 0) AS volatility_6h,
       price_rolling_std_12h / nullif(price_rolling_mean_12h, 0) AS volatility_12h,
       price_rolling_std_24h / nullif(price_rolling_mean_24h, 0) AS volatility_24h,
       price / nullif(price_lag_12h, 0) - 1 AS momentum_12h,
       price / nullif(price_lag_24h, 0) - 1 AS momentum_24h,
       (price - price_rolling_min_6h) / nullif(price_rolling_max_6h - price_rolling_min_6h, 0)
         AS price_position_6h,
       (price - price_rolling_min_12h) / nullif(price_rolling_max_12h - price_rolling_min_12h, 0)
         AS price_position_12h,
       (price - price_rolling_min_24h) / nullif(price_rolling_max_24h - price_rolling_min_24h, 0)
         AS price_position_24h,
       volume / nullif(volume_rolling_mean_24h, 0) AS volume_ratio_24h,
       price_pct_change_1h * volume_ratio_24h AS pv_momentum
FROM lag_features JOIN rolling_features USING (coin_id, vs_currency, row_no)
