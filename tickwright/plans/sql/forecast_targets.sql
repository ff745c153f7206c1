-- uses: numbered_bars
SELECT coin_id, vs_currency, row_no, ts, price,
       lead(price) OVER w AS target_price_1h,
       1 - filled / nullif(lead(filled) OVER w, 0) AS target_pct_change_1h,
       if(lead(price) OVER w > price, 1, 0) AS target_direction_1h
FROM numbered_bars
WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY row_no)
