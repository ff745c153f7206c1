-- uses: all_feature_rows
SELECT coin_id, vs_currency, row_no, ts, price, market_cap, volume, extraction_time,
       list_value(*COLUMNS(* EXCLUDE (
         coin_id, vs_currency, row_no, ts, price, market_cap, volume, extraction_time,
         target_price_1h, target_pct_change_1h, target_direction_1h))) AS engineered,
       target_price_1h, target_pct_change_1h, target_direction_1h
FROM all_feature_rows
