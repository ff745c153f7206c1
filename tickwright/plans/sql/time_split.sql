-- uses: feature_table
SELECT coin_id, vs_currency, row_no, ts,
       row_number() OVER (series ORDER BY row_no) - 1 AS split_pos,
       if(split_pos < floor(0.8 * count(*) OVER series), 'train', 'test') AS split_name
FROM feature_table
WINDOW series AS (PARTITION BY coin_id, vs_currency)
