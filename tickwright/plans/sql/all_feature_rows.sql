-- uses: lag_features, rolling_features, calendar_features, technical_indicators, forecast_targets
SELECT b.coin_id, b.vs_currency, b.row_no, b.ts, b.price, b.market_cap, b.volume, b.extraction_time,
       l.* EXCLUDE (coin_id, vs_currency, row_no, ts, price, volume),
       r.* EXCLUDE (coin_id, vs_currency, row_no, ts),
       c.* EXCLUDE (coin_id, vs_currency, row_no, ts),
       i.* EXCLUDE (coin_id, vs_currency, row_no, ts),
       t.* EXCLUDE (coin_id, vs_currency, row_no, ts, price)
FROM numbered_bars b
JOIN lag_features l USING (coin_id, vs_currency, row_no)
JOIN rolling_features r USING (coin_id, vs_currency, row_no)
JOIN calendar_features c USING (coin_id, vs_currency, row_no)
JOIN technical_indicators i USING (coin_id, vs_currency, row_no)
JOIN forecast_targets t USING (coin_id, vs_currency, row_no)
