-- uses: feature_table
SELECT coin_id, vs_currency, row_no, engineered FROM feature_table
